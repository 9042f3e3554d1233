"""Forecast quality jobs against independent DuckDB queries."""

import pytest

from matchcast import jobs


def test_calibration_bin_edges(spark):
    from pyspark.sql import functions as F

    from matchcast.functions.columns import calibration_bin

    probs = [0.0, 0.04, 0.5, 0.5, 0.9, 1.0, 0.28, 0.56, None]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r[0] for r in df.select(calibration_bin(F.col("p"), 25)).collect()]
    assert got == [0, 0, 12, 12, 22, 24, 6, 13, None]


def test_half_even_class(spark):
    from pyspark.sql import functions as F

    from matchcast.functions.columns import half_even_class

    df = spark.createDataFrame([(0.5,), (0.5000001,), (0.4999,), (None,)], "p double")
    assert [r[0] for r in df.select(half_even_class(F.col("p"))).collect()] == [0.0, 1.0, 0.0, None]
