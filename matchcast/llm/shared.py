"""Small helpers used by several operations of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.session import run_folder

# Words are runs of anything but the ASCII white space characters.
SPACE_CHARS = " \t\n\x0b\x0c\r"


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on the steps that made it, and a lost
    executor does not lose it.
    """
    folder = run_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def span_digest(spans: Column) -> Column:
    """SHA-256 (lowercase hex) of a comma-joined span list."""
    return F.sha2(spans, 256)
