"""Team-game table: each team's record and runs as they stood before each game."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import pythagorean, ratio, week_bucket
from matchcast.operators.reshape import unpivot_sides
from matchcast.operators.running import prior_totals
from matchcast.schemas import TEAM_GAME_FEATURES
from matchcast.settings import FINAL_STATUS, REGULAR_SEASON

TEAM_GAME_COLUMNS = [
    "team_id", "season", "gamepk", "gamedate", "gamedt", "gametype", "opponent",
    "game_status", "team_win", "team_score", "opponent_score", "home_game",
]

# What the team rows take from a game.
GAME_COLUMNS = [
    "season", "gamepk", "gamedate", "gamedt", "gametype", "game_status",
    "home_id", "away_id", "home_win", "home_score", "away_score",
]

# Rows of one team, game type and season form a running-total group.
TEAM_GROUP = ("team_id", "gametype", "season")
GAME_ORDER = ("gamedt", "gamepk")


def unpivoted(games: DataFrame) -> DataFrame:
    """Two rows per game, home and away; a repeated game repeats them."""
    shared = ["season", "gamepk", "gamedate", "gamedt", "gametype", "game_status"]
    home = {
        "team_id": F.col("home_id"),
        "opponent": F.col("away_id"),
        "team_win": F.col("home_win"),
        "team_score": F.col("home_score"),
        "opponent_score": F.col("away_score"),
        "home_game": F.lit(1),
    }
    away = {
        "team_id": F.col("away_id"),
        "opponent": F.col("home_id"),
        "team_win": F.lit(1) - F.col("home_win"),
        "team_score": F.col("away_score"),
        "opponent_score": F.col("home_score"),
        "home_game": F.lit(0),
    }
    return unpivot_sides(games, shared, [home, away]).select(*TEAM_GAME_COLUMNS)


def games_by_team(games: DataFrame) -> DataFrame:
    """Two rows per game, home and away, exact repeated rows removed.

    ``games`` are typed games (``staging.typed_games``).  The away row swaps
    the scores and has ``team_win = 1 - home_win``, so a tied final counts as
    an away win, as in the stored data.  Each side's row holds all values of its
    game that are read here, so the rows repeat exactly where the games do.
    """
    return unpivoted(games.select(*GAME_COLUMNS).dropDuplicates())


def _running(team_rows: DataFrame, dedupe: bool) -> DataFrame:
    return prior_totals(
        team_rows,
        keys=TEAM_GROUP,
        order=GAME_ORDER,
        chunk=week_bucket("gamedt"),
        measures={
            "total_team_wins": F.col("team_win").cast("long"),
            "total_team_losses": (F.lit(1) - F.col("team_win")).cast("long"),
            "total_team_runs_scored": F.col("team_score").cast("long"),
            "total_team_runs_allowed": F.col("opponent_score").cast("long"),
        },
        row_count="total_games_played",
        dedupe=dedupe,
    )


def _rates(running: DataFrame) -> DataFrame:
    g = F.col("total_games_played")
    scored, allowed = F.col("total_team_runs_scored"), F.col("total_team_runs_allowed")
    return running.withColumns(
        {
            "team_win_pct": ratio("total_team_wins", g),
            "run_differential": scored - allowed,
            "runs_per_game": ratio(scored, g),
            "runs_allowed_per_game": ratio(allowed, g),
            "run_differential_per_game": ratio(scored - allowed, g),
            "pythagorean_win_percentage": pythagorean(scored, allowed),
        }
    )


def team_game_features(games: DataFrame) -> DataFrame:
    """The 23-column team-game table.

    Running totals cover strictly earlier games of the same team, game type
    and season, ordered by start time then game key; unplayed games count as
    games played but add nothing to the sums.  Changing a game's result can
    only change features of later games.
    """
    return features_of_team_rows(unpivoted(games))


def features_of_team_rows(team_rows: DataFrame) -> DataFrame:
    """The team-game table of the given team rows, which must be whole groups of a team and season."""
    running = _running(team_rows, dedupe=True)
    return _rates(running).select(*[f.name for f in TEAM_GAME_FEATURES.fields])


def team_running_record(games: DataFrame) -> DataFrame:
    """Games played, wins, losses and win percentage going into each game."""
    return team_game_features(games).select(
        "team_id", "gamepk", "total_games_played", "total_team_wins", "total_team_losses", "team_win_pct"
    )


def team_running_runs(games: DataFrame) -> DataFrame:
    """Runs scored and allowed, differential, per-game rates and Pythagorean value before each game."""
    return team_game_features(games).select(
        "team_id", "gamepk", "total_team_runs_scored", "total_team_runs_allowed", "run_differential",
        "runs_per_game", "runs_allowed_per_game", "run_differential_per_game", "pythagorean_win_percentage",
    )


def team_season_records(team_rows: DataFrame) -> DataFrame:
    """Regular-season wins, losses and win percentage per team and season.

    ``team_rows`` are ``games_by_team`` rows; unplayed games (NULL result) are
    skipped by the sums.  Aggregated with a map-side partial aggregate, so a
    team with many games sends one partial row per task.
    """
    wins = F.sum(F.col("team_win")).alias("total_wins")
    losses = F.sum(F.lit(1) - F.col("team_win")).alias("total_losses")
    return (
        team_rows.where(F.col("gametype") == REGULAR_SEASON)
        .groupBy("season", "team_id")
        .agg(wins, losses)
        .withColumn("win_pct", ratio("total_wins", F.col("total_wins") + F.col("total_losses")))
        .select("season", "team_id", "total_wins", "total_losses", "win_pct")
    )


def standings_as_of(team_rows: DataFrame, teams: DataFrame, on_date: _dt.date) -> DataFrame:
    """Regular-season standings on ``on_date``: final games of that season dated before it."""
    season = on_date.year
    played = team_rows.where(
        (F.col("gametype") == REGULAR_SEASON)
        & (F.col("game_status") == FINAL_STATUS)
        & (F.col("season") == season)
        & (F.col("gamedate") < F.lit(on_date))
    )
    table = played.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("team_win").cast("long").alias("wins"),
        F.sum(F.lit(1) - F.col("team_win")).cast("long").alias("losses"),
    )
    table = table.withColumn("win_pct", ratio("wins", F.col("wins") + F.col("losses")))
    lookup = teams.select("team_id", "team_abbr", "league_id")
    return table.join(lookup, "team_id", "left").select(
        "team_id", "team_abbr", "league_id", "games", "wins", "losses", "win_pct"
    )


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.

GAMES_BY_TEAM_SQL = """
WITH g AS (
    SELECT CAST(year(gamedate) AS INTEGER) AS season, gamepk, gamedate, gamedt, gametype, game_status,
           home_id, away_id, CAST(home_win AS INTEGER) AS home_win, home_score, away_score
    FROM schedule_endpoint
)
SELECT home_id AS team_id, season, gamepk, gamedate, gamedt, gametype, away_id AS opponent, game_status,
       home_win AS team_win, home_score AS team_score, away_score AS opponent_score, 1 AS home_game
FROM g
UNION
SELECT away_id, season, gamepk, gamedate, gamedt, gametype, home_id, game_status,
       1 - home_win, away_score, home_score, 0
FROM g
"""

TEAM_GAME_FEATURES_SQL = f"""
WITH team_games AS ({GAMES_BY_TEAM_SQL}),
w AS (
    SELECT *,
        COUNT(*) OVER p AS n,
        SUM(team_win) OVER p AS wins,
        SUM(1 - team_win) OVER p AS losses,
        SUM(team_score) OVER p AS scored,
        SUM(opponent_score) OVER p AS allowed
    FROM team_games
    WINDOW p AS (PARTITION BY team_id, gametype, season ORDER BY gamedt, gamepk
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
)
SELECT team_id, season, gamepk, gamedate, gamedt, gametype, opponent, game_status, team_win, team_score,
    opponent_score, home_game,
    CAST(n AS BIGINT) AS total_games_played,
    CAST(wins AS BIGINT) AS total_team_wins,
    CAST(losses AS BIGINT) AS total_team_losses,
    wins::DOUBLE / NULLIF(n, 0) AS team_win_pct,
    CAST(scored AS BIGINT) AS total_team_runs_scored,
    CAST(allowed AS BIGINT) AS total_team_runs_allowed,
    CAST(scored - allowed AS BIGINT) AS run_differential,
    scored::DOUBLE / NULLIF(n, 0) AS runs_per_game,
    allowed::DOUBLE / NULLIF(n, 0) AS runs_allowed_per_game,
    (scored - allowed)::DOUBLE / NULLIF(n, 0) AS run_differential_per_game,
    1.0 / (1.0 + power(allowed::DOUBLE / NULLIF(scored, 0), 2)) AS pythagorean_win_percentage
FROM w
"""

TEAM_RUNNING_RECORD_SQL = f"""
SELECT team_id, gamepk, total_games_played, total_team_wins, total_team_losses, team_win_pct
FROM ({TEAM_GAME_FEATURES_SQL})
"""

TEAM_RUNNING_RUNS_SQL = f"""
SELECT team_id, gamepk, total_team_runs_scored, total_team_runs_allowed, run_differential, runs_per_game,
    runs_allowed_per_game, run_differential_per_game, pythagorean_win_percentage
FROM ({TEAM_GAME_FEATURES_SQL})
"""

TEAM_SEASON_RECORDS_SQL = f"""
SELECT season, team_id, CAST(SUM(team_win) AS BIGINT) AS total_wins, CAST(SUM(1 - team_win) AS BIGINT) AS total_losses,
    SUM(team_win)::DOUBLE / NULLIF(SUM(team_win) + SUM(1 - team_win), 0) AS win_pct
FROM ({GAMES_BY_TEAM_SQL})
WHERE gametype = 'R'
GROUP BY season, team_id
"""

STANDINGS_AS_OF_SQL = f"""
WITH played AS (
    SELECT * FROM ({GAMES_BY_TEAM_SQL})
    WHERE gametype = 'R' AND game_status = 'F' AND season = 2025 AND gamedate < DATE '2025-07-01'
), s AS (
    SELECT team_id, COUNT(*) AS games, SUM(team_win) AS wins, SUM(1 - team_win) AS losses FROM played GROUP BY team_id
)
SELECT s.team_id, t.team_abbr, t.league_id, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
    CAST(losses AS BIGINT) AS losses, wins::DOUBLE / NULLIF(wins + losses, 0) AS win_pct
FROM s LEFT JOIN team_ids t ON s.team_id = t.team_id
"""
