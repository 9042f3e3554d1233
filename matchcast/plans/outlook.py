"""Reports for those who use the forecasts: next games, model inputs over time, payroll gaps."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import timestamp_literal
from matchcast.operators.joins import broadcast_if_small
from matchcast.settings import FINAL_STATUS, MODEL_FEATURES, REGULAR_SEASON


def next_game_forecast(teams: DataFrame, games: DataFrame, published: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Every team's next game after ``as_of`` with its latest published chance to win it.

    A team without a next game, or a game without a forecast, keeps NULLs.  Games
    and forecasts are reduced to one row per team and game before any join.
    """
    now = timestamp_literal(as_of)
    ahead = games.where((F.col("game_status") != FINAL_STATUS) & (F.col("gamedt") > now))
    sides = ahead.select("gamepk", "gamedt", "home_id", "away_id", F.explode(F.array("home_id", "away_id")).alias("team_id"))
    game = F.struct("gamedt", "gamepk", "home_id", "away_id")
    upcoming = sides.groupBy("team_id").agg(F.min(game).alias("game")).select("team_id", "game.*")
    made = published.where(F.col("forecast_datetime") <= now)
    latest = made.groupBy("gamepk").agg(F.max(F.struct("forecast_datetime", "home_win_prob")).alias("forecast"))
    is_home = F.col("home_id") == F.col("team_id")
    prob = F.col("forecast.home_win_prob")
    found = teams.select("team_id", "team_name").join(upcoming, "team_id", "left").join(latest, "gamepk", "left")
    return found.select(
        "team_id", "team_name", "gamepk", "gamedt", is_home.alias("is_home"),
        F.when(is_home, F.col("away_id")).otherwise(F.col("home_id")).alias("opponent_id"),
        F.when(is_home, prob).otherwise(1 - prob).alias("win_prob"), "forecast.forecast_datetime",
    )


def feature_profile(rows: DataFrame, features: Sequence[str], prefix: str) -> DataFrame:
    """Row count, missing values, mean and deviation of every feature, from one pass over ``rows``."""
    def value(name: str):
        return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))

    measures = [
        F.struct(
            F.lit(name).alias("feature"), F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.count(F.when(value(name).isNull(), 1)).alias(f"{prefix}_missing"),
            F.avg(value(name)).alias(f"{prefix}_mean"), F.stddev_samp(value(name)).alias(f"{prefix}_std"),
        )
        for name in features
    ]
    return rows.agg(F.array(*measures).alias("measures")).select(F.inline("measures"))


def feature_drift(training: DataFrame, scoring: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Profiles of the model's inputs at training and at scoring, one row per feature."""
    return feature_profile(training, features, "train").join(feature_profile(scoring, features, "score"), "feature")


def payroll_match_gaps(teams: DataFrame, payroll: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Teams and seasons without a payroll row, the final games that miss it, and a misspelt row that would fit.

    The seasons of the payroll table are few, so they are listed once and given to
    every team.
    """
    seasons = sorted(row[0] for row in payroll.where("season is not null").select("season").distinct().collect())
    wanted = teams.select("team_id", "team_abbr", F.explode(F.array(*[F.lit(season) for season in seasons]).cast("array<int>")).alias("season"))
    exact = payroll.select("season", F.col("team").alias("team_abbr")).distinct()
    gaps = wanted.join(exact, ["season", "team_abbr"], "left_anti")
    final = team_rows.where((F.col("gametype") == REGULAR_SEASON) & (F.col("game_status") == FINAL_STATUS))
    played = final.groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("games"))
    plain = lambda name: F.lower(F.trim(F.col(name)))
    unmatched = exact.join(teams.select("team_abbr"), "team_abbr", "left_anti")
    spelt = unmatched.groupBy("season", plain("team_abbr").alias("plain")).agg(F.min("team_abbr").alias("written_as"))
    found = gaps.withColumn("plain", plain("team_abbr")).join(broadcast_if_small(spelt), ["season", "plain"], "left")
    return found.join(played, ["season", "team_id"], "left").select(
        "season", "team_id", "team_abbr", F.coalesce("games", F.lit(0)).cast("long").alias("games"), "written_as"
    )


# Reference SQL (DuckDB dialect) over the stored tables, used to test the reports above.

NEXT_GAME_FORECAST_SQL = """
WITH sides AS (
    SELECT home_id AS team_id, gamepk, gamedt, home_id, away_id FROM schedule_endpoint
    WHERE game_status <> 'F' AND gamedt > TIMESTAMPTZ '2025-07-20 12:00:00+00'
    UNION ALL
    SELECT away_id, gamepk, gamedt, home_id, away_id FROM schedule_endpoint
    WHERE game_status <> 'F' AND gamedt > TIMESTAMPTZ '2025-07-20 12:00:00+00'
),
upcoming AS (
    SELECT * FROM sides QUALIFY ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY gamedt, gamepk, home_id, away_id) = 1
),
latest AS (
    SELECT gamepk, home_win_prob, forecast_datetime FROM completed_predictions
    WHERE forecast_datetime <= TIMESTAMPTZ '2025-07-20 12:00:00+00'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY gamepk ORDER BY forecast_datetime DESC, home_win_prob DESC) = 1
)
SELECT t.team_id, t.team_name, u.gamepk, u.gamedt, u.home_id = t.team_id AS is_home,
    CASE WHEN u.home_id = t.team_id THEN u.away_id ELSE u.home_id END AS opponent_id,
    CASE WHEN u.home_id = t.team_id THEN l.home_win_prob ELSE 1 - l.home_win_prob END AS win_prob,
    l.forecast_datetime
FROM team_ids t LEFT JOIN upcoming u ON t.team_id = u.team_id LEFT JOIN latest l ON u.gamepk = l.gamepk
"""

PAYROLL_MATCH_GAPS_SQL = """
WITH seasons AS (SELECT DISTINCT season FROM payroll_tables WHERE season IS NOT NULL),
played AS (
    SELECT team_id, year(gamedate) AS season, COUNT(*) AS games FROM (
        SELECT DISTINCT home_id AS team_id, gamepk, gamedate, gamedt, away_id AS opponent, home_win, home_score, away_score, 1 AS side
        FROM schedule_endpoint WHERE gametype = 'R' AND game_status = 'F'
        UNION ALL
        SELECT DISTINCT away_id, gamepk, gamedate, gamedt, home_id, home_win, away_score, home_score, 0
        FROM schedule_endpoint WHERE gametype = 'R' AND game_status = 'F'
    ) GROUP BY ALL
)
SELECT s.season, t.team_id, t.team_abbr, CAST(COALESCE(p.games, 0) AS BIGINT) AS games, (
    SELECT MIN(q.team) FROM payroll_tables q
    WHERE q.season = s.season AND lower(trim(q.team, ' ')) = lower(trim(t.team_abbr, ' '))
        AND q.team NOT IN (SELECT team_abbr FROM team_ids WHERE team_abbr IS NOT NULL)
) AS written_as
FROM team_ids t CROSS JOIN seasons s LEFT JOIN played p ON p.team_id = t.team_id AND p.season = s.season
WHERE NOT EXISTS (SELECT 1 FROM payroll_tables q WHERE q.season = s.season AND q.team = t.team_abbr)
"""
