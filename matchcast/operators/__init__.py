"""General DataFrame operators the forecasting tables are built from."""
