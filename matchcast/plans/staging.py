"""Staged schedule: typed game rows with season and both teams' names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import season_of, timestamp_literal, win_flag
from matchcast.operators.joins import broadcast_if_small
from matchcast.schemas import SIDES, STAGED_SCHEDULE


def _earned_runs(c: str):
    # Whole-number doubles; rounding first makes 2.7 read as 3, like a
    # database cast, and NaN fails the ANSI cast.
    return F.round(F.col(c)).cast("int")


def typed_games(endpoint: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Stored games with the staged types, without team names.

    Casts are ANSI casts: a value that does not cast raises instead of
    becoming NULL.  ``last_updated_datetime`` is the run time when ``as_of``
    is given, otherwise the stored value.
    """
    cols = [
        season_of("gamedate").alias("season"),
        F.col("gamepk").cast("long").alias("gamepk"),
        F.col("gamedate"),
        F.col("gamedt"),
        F.col("gametype"),
        F.col("game_status"),
        F.col("home_id").cast("long").alias("home_id"),
        F.col("away_id").cast("long").alias("away_id"),
        win_flag("home_win").alias("home_win"),
        F.col("home_score").cast("int").alias("home_score"),
        F.col("away_score").cast("int").alias("away_score"),
        F.col("home_wins").cast("int").alias("home_wins"),
        F.col("away_wins").cast("int").alias("away_wins"),
        F.col("away_losses").cast("int").alias("away_losses"),
        F.col("home_losses").cast("int").alias("home_losses"),
        F.col("home_pct").cast("double").alias("home_pct"),
        F.col("away_pct").cast("double").alias("away_pct"),
    ]
    for s in SIDES:
        cols += [
            F.col(f"{s}_pitcher_id").cast("long").alias(f"{s}_pitcher_id"),
            F.col(f"{s}_pitcher_fullname"),
            F.col(f"{s}_pitcher_era_postgame").cast("double").alias(f"{s}_pitcher_era_postgame"),
            F.col(f"{s}_pitcher_innings_pitched_postgame").cast("double").alias(f"{s}_pitcher_innings_pitched_postgame"),
            F.col(f"{s}_pitcher_innings_pitched_game").cast("double").alias(f"{s}_pitcher_innings_pitched_game"),
            _earned_runs(f"{s}_pitcher_earned_runs_game").alias(f"{s}_pitcher_earned_runs_game"),
            _earned_runs(f"{s}_pitcher_earned_runs_postgame").alias(f"{s}_pitcher_earned_runs_postgame"),
        ]
    stamp = timestamp_literal(as_of) if as_of is not None else F.col("last_updated_datetime")
    cols.append(stamp.alias("last_updated_datetime"))
    return endpoint.select(*cols)


def attach_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Join the team lookup twice, as home and as away side.

    Team ids are unique in the lookup, so rows never multiply; an unknown id
    gets NULL name and abbreviation and the game is kept.  The lookup is
    broadcast after a row-count check.
    """
    lookup = broadcast_if_small(teams.select("team_id", "team_name", "team_abbr"))
    out = games
    for s in SIDES:
        side = lookup.select(
            F.col("team_id").alias(f"__{s}_team_id"),
            F.col("team_name").alias(f"{s}_team_name"),
            F.col("team_abbr").alias(f"{s}_team_abbr"),
        )
        out = out.join(side, out[f"{s}_id"] == side[f"__{s}_team_id"], "left").drop(f"__{s}_team_id")
    return out


def stage_schedule(endpoint: DataFrame, teams: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The 36-column staged schedule, one row per stored game, in declared order."""
    staged = attach_team_names(typed_games(endpoint, as_of), teams)
    return staged.select(*[f.name for f in STAGED_SCHEDULE.fields])


def team_names_by_game(endpoint: DataFrame, teams: DataFrame) -> DataFrame:
    """Game key, both team ids and both teams' names and abbreviations."""
    games = endpoint.select(
        F.col("gamepk").cast("long").alias("gamepk"),
        F.col("home_id").cast("long").alias("home_id"),
        F.col("away_id").cast("long").alias("away_id"),
    )
    return attach_team_names(games, teams).select(
        "gamepk", "home_id", "home_team_name", "home_team_abbr",
        "away_id", "away_team_name", "away_team_abbr",
    )


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.

STAGED_SCHEDULE_SQL = """
SELECT CAST(year(s.gamedate) AS INTEGER) AS season, s.gamepk, s.gamedate, s.gamedt, s.gametype, s.game_status,
    s.home_id, h.team_name AS home_team_name, h.team_abbr AS home_team_abbr,
    s.away_id, a.team_name AS away_team_name, a.team_abbr AS away_team_abbr,
    CAST(s.home_win AS INTEGER) AS home_win, s.home_score, s.away_score, s.home_wins, s.away_wins,
    s.away_losses, s.home_losses, CAST(s.home_pct AS DOUBLE) AS home_pct, CAST(s.away_pct AS DOUBLE) AS away_pct,
    s.home_pitcher_id, s.home_pitcher_fullname, s.home_pitcher_era_postgame,
    s.home_pitcher_innings_pitched_postgame, s.home_pitcher_innings_pitched_game,
    CAST(round(s.home_pitcher_earned_runs_game) AS INTEGER) AS home_pitcher_earned_runs_game,
    CAST(round(s.home_pitcher_earned_runs_postgame) AS INTEGER) AS home_pitcher_earned_runs_postgame,
    s.away_pitcher_id, s.away_pitcher_fullname, s.away_pitcher_era_postgame,
    s.away_pitcher_innings_pitched_postgame, s.away_pitcher_innings_pitched_game,
    CAST(round(s.away_pitcher_earned_runs_game) AS INTEGER) AS away_pitcher_earned_runs_game,
    CAST(round(s.away_pitcher_earned_runs_postgame) AS INTEGER) AS away_pitcher_earned_runs_postgame,
    TIMESTAMPTZ '2025-07-20 12:00:00+00' AS last_updated_datetime
FROM schedule_endpoint s
LEFT JOIN team_ids h ON s.home_id = h.team_id
LEFT JOIN team_ids a ON s.away_id = a.team_id
"""

TEAM_NAMES_BY_GAME_SQL = """
SELECT s.gamepk, s.home_id, h.team_name AS home_team_name, h.team_abbr AS home_team_abbr,
    s.away_id, a.team_name AS away_team_name, a.team_abbr AS away_team_abbr
FROM schedule_endpoint s
LEFT JOIN team_ids h ON s.home_id = h.team_id
LEFT JOIN team_ids a ON s.away_id = a.team_id
"""
