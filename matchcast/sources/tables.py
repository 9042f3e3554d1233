"""Read the stored tables of a deployment.

A deployment keeps one Parquet dataset per table under a common folder
(``<folder>/<name>.parquet``).  Readers return plain DataFrames so Catalyst can
push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEAM_IDS = "team_ids"
PAYROLL_TABLES = "payroll_tables"
SCHEDULE_ENDPOINT = "schedule_endpoint"
SCHEDULE_RESPONSES = "schedule_responses"
COMPLETED_PREDICTIONS = "completed_predictions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def schedule_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCHEDULE_ENDPOINT)


def team_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEAM_IDS)


def payroll_tables(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYROLL_TABLES)


def schedule_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCHEDULE_RESPONSES)


def completed_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMPLETED_PREDICTIONS)


# Values survive a seed file as they are: blanks, quotes, delimiters and line breaks, and empty text apart from NULL.
SEED_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def team_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a team lookup kept as a CSV seed file with a header row."""
    from matchcast.schemas import TEAM_IDS as schema

    return spark.read.schema(schema).options(**SEED_FORMAT, mode="FAILFAST", enforceSchema=False).csv(path)


def write_team_seed(teams: DataFrame, path: str) -> None:
    """Write a team lookup as a CSV seed file that ``team_seed_csv`` reads back unchanged."""
    from matchcast.schemas import TEAM_IDS as schema

    teams.select(*schema.names).write.options(**SEED_FORMAT, quoteAll=True).csv(path)
