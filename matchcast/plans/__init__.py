"""The forecasting tables, each a function of DataFrames."""
