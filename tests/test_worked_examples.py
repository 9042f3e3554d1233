"""Small inputs, made up for these tests, whose results are worked out by hand."""

import datetime as dt
import json

import pytest

from matchcast.functions.columns import lenient_number, season_of, timestamp_literal
from matchcast.schemas import SCHEDULE_ENDPOINT, SCHEDULE_RESPONSES
from matchcast.sources.responses import flatten, quarantined


def starts(spark, innings):
    """One home start per value, a day apart, with three earned runs each."""
    rows = []
    for i, value in enumerate(innings):
        day = dt.datetime(2024, 5, 1 + i, 20)
        game = {"gamepk": i, "gamedate": day.date(), "gamedt": day, "gametype": "R", "game_status": "F",
                "home_id": 1, "away_id": 2, "home_pitcher_id": 9, "home_pitcher_fullname": "A Starter",
                "home_pitcher_innings_pitched_game": value, "home_pitcher_earned_runs_game": 3.0}
        rows.append(tuple(game.get(field.name) for field in SCHEDULE_ENDPOINT.fields))
    schema = SCHEDULE_ENDPOINT.__class__([type(f)(f.name, f.dataType, True) for f in SCHEDULE_ENDPOINT.fields])
    return spark.createDataFrame(rows, schema).withColumn("season", season_of("gamedate"))


def test_odd_values_cost_no_other_game(spark):
    def game(key, score):
        side = {"team": {"id": 1}, "score": score, "isWinner": True}
        return {"gamePk": key, "gameType": "R", "gameDate": "2025-07-06T23:05:00Z", "officialDate": "2025-07-06",
                "status": {"statusCode": "F"}, "teams": {"home": side, "away": side}}

    good = json.dumps({"dates": [{"games": [game(1, "3"), game(2, 3.0), game(3, 4), game("x", None)]}]})
    bodies = [good, "[]", "12", '"down"', '{"dates":{}}', good + " x", "{} {}", good[:40], "", '{"dates":[]}']
    rows = [
        tuple({"response_id": i, "http_status": 200, "body": body, "fetched_at": dt.datetime(2025, 7, 7)}.get(f.name)
              for f in SCHEDULE_RESPONSES.fields)
        for i, body in enumerate(bodies)
    ]
    schema = SCHEDULE_RESPONSES.__class__([type(f)(f.name, f.dataType, True) for f in SCHEDULE_RESPONSES.fields])
    responses = spark.createDataFrame(rows, schema)
    scores = [(r["gamepk"], r["home_score"]) for r in flatten(responses).collect()]
    assert scores == [(1, 3), (2, 3), (3, 4), (None, None)]
    reasons = {r["response_id"]: r["reason"] for r in quarantined(responses).collect()}
    assert reasons == {1: "no_dates", 2: "no_dates", 3: "no_dates", 4: "no_dates", 5: "malformed_json",
                       6: "malformed_json", 7: "malformed_json", 8: "malformed_json"}


def test_lenient_numbers_take_decimals_only(spark):
    texts = [("1.5",), ("1.5d",), ("0x1p3",), ("-.--",), (" 2 ",), ("NaN",), ("",)]
    row = spark.createDataFrame(texts, "t string").select(lenient_number("t").alias("n")).collect()
    assert [r["n"] for r in row] == [1.5, None, None, None, 2.0, None, None]


def test_run_time_does_not_follow_the_session_zone(spark):
    instant = spark.range(1).select(timestamp_literal(dt.datetime(2025, 7, 20, 12)).cast("long"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert instant.first()[0] == 1753012800
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
