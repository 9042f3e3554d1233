"""The build run: every table written in order, checked and reported.  Team names here are made up."""

import pytest
from pyspark.sql import functions as F
from matchcast.sources import responses, tables


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_seed_file_keeps_every_value(spark, small_dir, scratch):
    names = ["  Blank Ends ", 'The "Quoted", Ones', "Línea\nNueva", "", None, "\\", "back\\slash", '"', "ñandú 梦"]
    lookup = tables.team_ids(spark, small_dir)
    rows = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "i long, name string")
    teams = rows.select(*[
        F.col("name").alias(field.name) if field.dataType.simpleString() == "string" else F.col("i").cast(field.dataType).alias(field.name)
        for field in lookup.schema.fields
    ])
    tables.write_team_seed(teams, f"{scratch}/seed")
    assert same_rows(tables.team_seed_csv(spark, f"{scratch}/seed"), teams.select(*tables.team_seed_csv(spark, f"{scratch}/seed").columns))


def test_objects_that_repeat_a_key_are_valid(spark):
    bodies = ['{"dates": [], "a": 1, "a": 2}', '{"dates": []} {"a": 1, "a": 2}', '{"a": 1, "a": 2}', '{"dates": [], "a": 1, "a": 2', '{"dates": []}']
    rows = spark.createDataFrame([(i, 200, body) for i, body in enumerate(bodies)], "response_id long, http_status int, body string")
    found = {row["response_id"]: row["reason"] for row in responses.classified(rows).collect()}
    assert found == {0: None, 1: responses.REASON_MALFORMED, 2: responses.REASON_NO_DATES, 3: responses.REASON_MALFORMED, 4: None}
