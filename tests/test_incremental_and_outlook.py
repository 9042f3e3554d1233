"""Incremental team features, versioned partitions and reports against full builds and reference SQL."""

import datetime as dt
import os

import pytest

from matchcast import jobs
from matchcast.plans import outlook
from matchcast.settings import MODEL_FEATURES


def test_drift_report_has_a_row_for_every_feature(spark, small_dir):
    report = {row["feature"]: row for row in jobs.feature_drift_report(spark, small_dir).collect()}
    assert list(sorted(report)) == sorted(MODEL_FEATURES)
    rows = jobs.select_model_features(spark, small_dir).toPandas()
    for name, row in report.items():
        known = rows[name][rows[name] != -1000]
        assert (row["train_rows"], row["train_missing"]) == (len(rows), len(rows) - len(known))
        assert row["train_mean"] == pytest.approx(known.mean()) and row["train_std"] == pytest.approx(known.std())


def test_profile_of_missing_and_absent_values(spark):
    rows = spark.createDataFrame([(None, 1.0), (float("nan"), 3.0)], "a double, b double")
    found = {row["feature"]: tuple(row)[1:] for row in outlook.feature_drift(rows, rows.limit(0), ["a", "b"]).collect()}
    assert found == {"a": (2, 2, None, None, 0, 0, None, None), "b": (2, 0, 2.0, pytest.approx(2**0.5), 0, 0, None, None)}
