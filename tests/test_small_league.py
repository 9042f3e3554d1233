"""A league of two teams, made up for these tests, whose matchups are worked out by hand.

It has a season in which a starter did not pitch, an unannounced starter, a payroll
row that occurs twice, and the 2021 season, whose wins are scaled to a full schedule.
"""

import datetime as dt

import pytest
from matchcast.plans import frames
from matchcast.plans.features import FeatureTables
from matchcast.schemas import PAYROLL_TABLES, SCHEDULE_ENDPOINT, TEAM_IDS

AS_OF = dt.datetime(2023, 5, 1, 12)


def game(key, day, home, away, score, home_start, away_start):
    at = dt.datetime.combine(day, dt.time(20), dt.timezone.utc)
    row = {"gamepk": key, "gamedate": day, "gamedt": at, "gametype": "R", "game_status": "F" if score else "S",
           "home_id": home, "away_id": away}
    if score:
        row |= {"home_score": score[0], "away_score": score[1], "home_win": score[0] > score[1]}
    for side, start in (("home", home_start), ("away", away_start)):
        names = ("pitcher_id", "pitcher_innings_pitched_game", "pitcher_earned_runs_game")
        row |= {f"{side}_{name}": value for name, value in zip(names, start)}
    return tuple(row.get(field.name) for field in SCHEDULE_ENDPOINT.fields)


@pytest.fixture(scope="module")
def league(spark):
    games = [
        game(1, dt.date(2021, 5, 1), 1, 2, (5, 3), (9, 6.1, 3.0), (8, 5.0, 5.0)),
        game(2, dt.date(2021, 5, 2), 2, 1, (4, 2), (8, 7.0, 2.0), (9, 5.2, 1.0)),
        game(3, dt.date(2022, 5, 1), 1, 2, (1, 2), (9, 6.0, 2.0), (None, None, None)),
        game(4, dt.date(2023, 5, 1), 1, 2, None, (9, None, None), (8, None, None)),
        game(5, dt.date(2023, 5, 8), 2, 1, None, (8, None, None), (9, None, None)),
        game(6, dt.date(2023, 5, 1), 2, 1, None, (None, None, None), (None, None, None)),
    ]
    payroll = [(2022, "AAA", 100, 27.0), (2022, "AAA", 100, 27.0), (2022, "BBB", 400, 30.0), (2023, "BBB", 500, 31.0)]
    teams = [(1, "Team A", "AAA", 7), (2, "Team B", "BBB", 7)]
    nullable = lambda schema: schema.__class__([type(f)(f.name, f.dataType, True) for f in schema.fields])
    tables = [spark.createDataFrame(rows, nullable(schema))
              for rows, schema in ((games, SCHEDULE_ENDPOINT), (teams, TEAM_IDS), (payroll, PAYROLL_TABLES))]
    return FeatureTables(spark, *tables, AS_OF).matchups().persist()


def test_sides_get_their_own_history(league):
    first, second = league.where("gamepk = 3").collect()
    assert first == second  # the home team's payroll row occurs twice
    assert (first["total_home_team_wins_last_season"], first["total_away_team_wins_last_season"]) == (81.0, 81.0)
    assert (first["home_team_payroll"], first["away_team_payroll"], first["avg_away_team_age"]) == (100, 400, 30.0)
    assert first["home_team_payroll_z_score"] == pytest.approx(-(3 ** -0.5))
    assert first["home_pitcher_era_previous_season"] == pytest.approx(9 * 4 / 11.3)
    assert first["away_pitcher_era_previous_season"] is None and first["away_pitcher_innings_pitched_career"] is None


def test_a_season_off_leaves_the_previous_season_empty(league):
    row = league.where("gamepk = 4").first()
    assert row["away_pitcher_era_previous_season"] is None
    assert row["away_pitcher_era_career"] == pytest.approx(9 * 7 / 12)
    assert row["home_pitcher_era_previous_season"] == pytest.approx(3.0)
    assert (row["total_home_team_wins_last_season"], row["total_away_team_wins_last_season"]) == (None, 1.0)


def test_frames_hold_their_games(league):
    keys = lambda rows: sorted(row["gamepk"] for row in rows.select("gamepk").collect())
    modeling, prediction = frames.modeling_frame(league), frames.prediction_frame(league, AS_OF)
    assert keys(modeling) == [1, 2, 3, 3] and keys(prediction) == [4, 5, 6]
    assert keys(frames.exclude_training_seasons(modeling, [2021])) == [3, 3]
    assert keys(frames.forecast_horizon(prediction, AS_OF, 7)) == [4, 6]
    assert keys(frames.forecast_horizon(prediction, AS_OF, 8)) == [4, 5, 6]
