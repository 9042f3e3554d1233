"""Physical plans of the jobs: built-in expressions only, no all-pairs joins, no single-task windows."""

import os

import pytest

from matchcast import jobs
from matchcast.session import apply_required_conf

JOBS = [
    jobs.stage_schedule, jobs.attach_team_names, jobs.games_by_team, jobs.build_team_game_features,
    jobs.team_season_records, jobs.team_standings_as_of, jobs.games_by_pitcher, jobs.build_pitcher_features,
    jobs.pitcher_features_true_innings, jobs.pitcher_previous_season, jobs.build_team_season_statistics,
    jobs.matchup_features, jobs.build_modeling_frame, jobs.build_prediction_frame, jobs.check_unique_gamepk,
    jobs.attach_team_form, jobs.attach_probable_pitchers, jobs.flatten_schedule_responses,
    jobs.quarantine_bad_responses, jobs.latest_game_versions, jobs.score_corrections,
    jobs.response_ingest_report, jobs.ingest_schedule, jobs.forecast_accuracy_by_date,
    jobs.latest_forecast_per_game, jobs.publish_predictions, jobs.calibration_curve, jobs.select_model_features,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_udf_all_pairs_join_or_single_task_window(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "Exchange SinglePartition" not in below, line


def test_column_pruning_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.build_team_game_features(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "home_pitcher_fullname" not in line  # pitcher columns are not read for team features


def test_running_totals_shuffle_only_the_columns_they_were_given(spark, data_root):
    plan = _plan(jobs.build_team_game_features(spark, os.path.join(data_root, "sf0.001")))
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert shuffles
    for line in shuffles:
        assert "__rt_" not in line


def test_running_totals_of_ordinary_teams_take_one_shuffle(spark, data_root):
    plan = _plan(jobs.build_team_game_features(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_session_keeps_generated_methods_short_enough_to_compile(spark):
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    try:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
        apply_required_conf(spark)
        assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
    finally:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", before)
