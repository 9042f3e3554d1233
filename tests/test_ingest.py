"""Ingest jobs against independent DuckDB queries over the landed responses."""

import pytest

from matchcast import jobs
from matchcast.plans import ingest
from tests.compare import assert_same_rows

CASES = [
    (jobs.flatten_schedule_responses, ingest.FLAT_GAMES_SQL),
    (jobs.quarantine_bad_responses, ingest.QUARANTINED_RESPONSES_SQL),
    (jobs.scan_schedule_window, ingest.SCAN_WINDOW_SQL),
    (jobs.filter_games_by_status, ingest.FILTER_GAMES_BY_STATUS_SQL),
    (jobs.drop_postponed_and_suspended, ingest.DROP_POSTPONED_AND_SUSPENDED_SQL),
    (jobs.final_outcomes, ingest.FINAL_OUTCOMES_SQL),
    (jobs.latest_game_versions, ingest.LATEST_GAME_VERSIONS_SQL),
    (jobs.score_corrections, ingest.SCORE_CORRECTIONS_SQL),
    (jobs.parse_game_times, ingest.PARSE_GAME_TIMES_SQL),
    (jobs.probable_pitcher_lines, ingest.PROBABLE_PITCHER_LINES_SQL),
    (jobs.response_ingest_report, ingest.RESPONSE_INGEST_REPORT_SQL),
    (jobs.stale_scheduled_games, ingest.STALE_SCHEDULED_GAMES_SQL),
    (jobs.ingest_schedule, ingest.INGEST_SCHEDULE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    import os

    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, tol=1e-9)


def test_landed_json_files_read_as_responses(spark, scratch):
    import json

    from matchcast.plans.ingest import kept_versions
    from matchcast.sources.responses import read_landed_files

    # Made-up response bodies, one file each; the second is truncated.
    game = {"gamePk": 7, "gameType": "R", "gameDate": "2025-07-06T23:05:00Z", "officialDate": "2025-07-06",
            "status": {"statusCode": "S"},
            "teams": {"home": {"team": {"id": 1}}, "away": {"team": {"id": 2}}}}
    good = json.dumps({"totalGames": 1, "dates": [{"date": "2025-07-06", "games": [game]}]})
    with open(f"{scratch}/a.json", "w") as f:
        f.write(good)
    with open(f"{scratch}/b.json", "w") as f:
        f.write(good[:30])
    responses = read_landed_files(spark, scratch)
    assert responses.count() == 2
    assert responses.where("fetched_at IS NULL OR response_id IS NULL").count() == 0
    versions = kept_versions(responses, None).collect()
    assert [(v["gamepk"], v["home_id"], v["away_id"]) for v in versions] == [(7, 1, 2)]
    from matchcast.sources.responses import quarantined

    assert [r["reason"] for r in quarantined(responses).collect()] == ["malformed_json"]


def test_numbers_in_responses_keep_their_meaning(spark):
    from pyspark.sql import functions as F

    from matchcast.functions.columns import lenient_number, whole_number

    texts = ["3", "+3.0", " -4. ", "3.5", "1e400", "NaN", "3d", "-.--", "", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string").orderBy("i")
    found = [tuple(row) for row in rows.select(whole_number(F.col("text")), lenient_number(F.col("text"))).collect()]
    assert found == [(3, 3.0), (3, 3.0), (-4, -4.0), (None, 3.5)] + [(None, None)] * 6


def test_odd_bodies_are_judged_in_one_pass(spark):
    import json

    from matchcast.schemas import SCHEDULE_RESPONSES
    from matchcast.sources import responses as landed

    # Made-up bodies: a suspended game with an oddly typed starter, and four that are faulty.
    game = {"gamePk": 7, "gameType": "R", "status": {"statusCode": "F"}, "resumeDate": None,
            "teams": {"home": {"score": 3, "probablePitcher": "unknown"}, "away": {"score": 2}}}
    good = json.dumps({"dates": [{"games": [game]}]})
    bodies = [good, good + " x", good + "," + good, good[:-2], '{"dates": 5}']
    fields = SCHEDULE_RESPONSES.names
    rows = [tuple({"response_id": i, "http_status": 200, "body": body}.get(name) for name in fields) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, SCHEDULE_RESPONSES)
    reasons = {row["response_id"]: row["reason"] for row in landed.classified(responses).collect()}
    assert reasons == {0: None, 1: "malformed_json", 2: "malformed_json", 3: "malformed_json", 4: "no_dates"}
    for starters in (True, False):
        found = landed.flatten(responses, starters).select("response_id", "gamepk", "home_score", "has_resume_key").collect()
        assert [tuple(row) for row in found] == [(0, 7, 3, True)]
    # Results are read without the starters' statistics.
    assert "inningsPitched" not in ingest.final_outcomes(responses)._jdf.queryExecution().toString()
