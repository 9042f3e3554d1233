"""matchcast: head-to-head game forecasting on Apache Spark.

The package turns landed schedule feeds into keyed game tables, computes team,
starting-pitcher and payroll features as they stood before each game, assembles
training and scoring frames, trains and applies a gradient-boosted
win-probability model with Spark MLlib, and tracks the quality of published
forecasts.  Every step is a function from DataFrames to a DataFrame; I/O stays
at the edges (``matchcast.sources`` and ``matchcast.operators.storage``).
"""

__all__ = ["settings"]
