"""Streaming schedule refresh on a handful of responses built here.

The responses below are made up for the test: one game seen scheduled, then
final, then in an older correction that lands late; a response landed twice;
a truncated body; a 503 error; a postponed game and a suspended one.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from matchcast.plans.ingest import STORED_COLUMNS, ingest
from matchcast.schemas import SCHEDULE_ENDPOINT, SCHEDULE_RESPONSES
from matchcast.sources import responses as landed

UTC = dt.timezone.utc


def _side(team_id, score, winner):
    side = {"team": {"id": team_id, "name": f"Team {team_id}"}, "leagueRecord": {"wins": 3, "losses": 2, "pct": ".600"}}
    if score is not None:
        side["score"] = score
    if winner is not None:
        side["isWinner"] = winner
    return side


def _game(pk, status, home=None, away=None, suspended=False):
    g = {
        "gamePk": pk, "gameType": "R", "season": "2025", "gameDate": "2025-07-06T23:05:00Z",
        "officialDate": "2025-07-06", "calendarEventID": f"event-{pk}", "status": {"statusCode": status},
        "teams": {
            "home": _side(1, home, None if home is None else home > away),
            "away": _side(2, away, None if away is None else away > home),
        },
    }
    if suspended:
        g["resumeDate"] = None  # the key alone marks a suspended game
    return g


def _body(*games):
    return json.dumps({"totalGames": len(games), "dates": [{"date": "2025-07-06", "games": list(games)}]})


def _response(rid, hour, body, status=200):
    fetched = dt.datetime(2025, 7, 7, hour, tzinfo=UTC)
    return (rid, fetched, 1, None, dt.date(2025, 6, 7), dt.date(2025, 8, 6), status, body)


RESPONSES = {
    1: _response(1, 10, _body(_game(1, "S"), _game(2, "F", 3, 2))),
    2: _response(2, 12, _body(_game(1, "F", 5, 4))),
    3: _response(3, 11, _body(_game(1, "F", 1, 9))),  # older correction, lands after 2
    4: _response(4, 12, _body(_game(1, "F", 5, 4))),  # 2 landed again
    5: _response(5, 13, _body(_game(1, "F", 0, 0))[:40]),  # truncated
    6: _response(6, 13, '{"message": "unavailable"}', status=503),
    7: _response(7, 13, _body(_game(3, "DR"), _game(4, "F", 2, 1, suspended=True))),
}
ARRIVALS = [[1], [2, 5], [3, 6], [4, 7]]


def _stored_row(pk, status, hour):
    row = {c: None for c in STORED_COLUMNS}
    row.update(
        gamepk=pk, calendar_event_id=f"event-{pk}", gamedate=dt.date(2025, 7, 6),
        gamedt=dt.datetime(2025, 7, 6, 23, 5, tzinfo=UTC), gametype="R", game_status=status,
        last_updated_datetime=dt.datetime(2025, 7, 7, hour, tzinfo=UTC), home_id=1, away_id=2,
        home_wins=3, home_losses=2, home_pct=".600", away_wins=3, away_losses=2, away_pct=".600",
    )
    return tuple(row[c] for c in STORED_COLUMNS)


@pytest.fixture()
def stored(spark):
    # Game 1 stored with a fetch time later than every response: a streamed
    # version still replaces a row of the initial table.  Game 900 is never
    # in a response and must stay.
    return spark.createDataFrame([_stored_row(1, "S", 23), _stored_row(900, "F", 9)], SCHEDULE_ENDPOINT)


def _land(spark, landing, ids):
    rows = [RESPONSES[i] for i in ids]
    spark.createDataFrame(rows, SCHEDULE_RESPONSES).coalesce(1).write.mode("append").parquet(landing)


def _folders(scratch):
    return {
        "table_root": f"{scratch}/games",
        "checkpoint_dir": f"{scratch}/checkpoint",
        "quarantine_root": f"{scratch}/quarantine",
    }


def _rows(df):
    return sorted(tuple(r) for r in df.select(*STORED_COLUMNS).collect())


def test_one_parse_gives_both_games_and_faults(spark):
    responses = spark.createDataFrame(list(RESPONSES.values()), SCHEDULE_RESPONSES)
    rows = landed.flatten_with_faults(responses)
    games, faults = landed.flatten(responses), landed.quarantined(responses)
    for found, wanted in ((rows.where("reason is null"), games), (rows.where("reason is not null"), faults)):
        assert sorted(map(str, found.select(*wanted.columns).collect())) == sorted(map(str, wanted.collect()))
