"""Home-versus-away frames for training and scoring.

``matchup_features`` gives every staged game one wide row with each side's
pre-game team form, probable starter and season statistics.  The training
frame and the scoring frame are filters of it.

Plan shape: the team-game and pitcher tables are computed on their own
partitionings (by team and by pitcher).  Each is brought back to one row per
game by a single aggregation keyed on ``gamepk``, so the staged games, the
team form and the starters meet in joins on ``gamepk`` alone: every input is
shuffled once, and no join re-shuffles the wide game rows.  Game keys are
unique in the stored games, so each game has one home and one away team row.
The team-season table (a few rows per team) is joined last.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import difference, timestamp_literal, timestamp_ntz_literal
from matchcast.operators.joins import DEFAULT_BROADCAST_ROWS
from matchcast.schemas import MODELING_FRAME, PREDICTION_FRAME, SIDES
from matchcast.settings import (
    EXCLUDED_TRAINING_SEASONS,
    FINAL_STATUS,
    FORECAST_HORIZON_DAYS,
    REGULAR_SEASON,
)

# Team-game columns per side: frame name -> team-game column.
TEAM_FORM = {
    "total_{s}_team_wins_todate": "total_team_wins",
    "total_{s}_team_losses_todate": "total_team_losses",
    "{s}_team_win_percentage_todate": "team_win_pct",
    "total_{s}_team_runs_scored_todate": "total_team_runs_scored",
    "total_{s}_team_runs_allowed_todate": "total_team_runs_allowed",
    "{s}_team_run_differential_per_game": "run_differential_per_game",
    "{s}_team_runs_per_game": "runs_per_game",
    "{s}_team_runs_allowed_per_game": "runs_allowed_per_game",
    "{s}_team_pythagorean_win_percentage": "pythagorean_win_percentage",
    "total_{s}_team_games_played_season": "total_games_played",
}

# Pitcher columns per side: frame name -> pitcher-table column.
STARTER = {
    "{s}_pitcher_era_season": "pitcher_era_season",
    "{s}_pitcher_era_previous_season": "pitcher_era_previous_season",
    "{s}_pitcher_era_career": "pitcher_era_career",
    "{s}_pitcher_innings_pitched_season": "cumulative_innings_pitched_season",
    "{s}_pitcher_innings_pitched_career": "cumulative_innings_pitched_career",
}

# Team-season columns per side: frame name -> team-season column.
SEASON_STATS = {
    "{s}_team_payroll": "total_team_payroll",
    "total_{s}_team_wins_last_season": "team_total_wins_last_season",
    "avg_{s}_team_age": "avg_team_age",
    "{s}_team_payroll_z_score": "z_score_payroll",
}


def team_form_by_game(team_features: DataFrame) -> DataFrame:
    """One row per game with each side's team form (home row: ``home_game = 1``)."""
    aggs = []
    for s, flag in (("home", 1), ("away", 0)):
        is_side = F.col("home_game") == flag
        aggs.append(F.max(F.when(is_side, F.col("team_id"))).alias(f"__{s}_form_team"))
        for name, source in TEAM_FORM.items():
            aggs.append(F.max(F.when(is_side, F.col(source))).alias(name.format(s=s)))
    return team_features.groupBy("gamepk").agg(*aggs)


def starters_by_game(pitcher_features: DataFrame) -> DataFrame:
    """One row per game with the list of its announced starters' features (at most two)."""
    fields = [F.col("pitcher_id")] + [F.col(c) for c in sorted(set(STARTER.values()))]
    return (
        pitcher_features.where(F.col("pitcher_id").isNotNull())
        .groupBy("gamepk")
        .agg(F.collect_list(F.struct(*fields)).alias("__starters"))
    )


def _starter_columns(side: str) -> list:
    match = F.filter(F.col("__starters"), lambda p: p["pitcher_id"] == F.col(f"{side}_pitcher_id"))
    first = F.get(match, 0)
    return [first[source].alias(name.format(s=side)) for name, source in STARTER.items()]


def matchup_features(staged: DataFrame, team_features: DataFrame, pitcher_features: DataFrame,
                     season_stats: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The 52 prediction-frame columns for every staged game, whatever its status, type or date.

    A side's starter matches by equal ``pitcher_id`` (an unannounced starter
    matches nothing); its team form by game, team and home flag; its season
    statistics by season and team, where several matching rows repeat the
    game, as a left join does.
    """
    form = team_form_by_game(team_features)
    starters = starters_by_game(pitcher_features)
    games = staged.join(form, "gamepk", "left").join(starters, "gamepk", "left")

    cols = [
        "season", "gamedate", "gamepk", "home_team_abbr", "away_team_abbr", "home_win",
        "gamedt", "home_id", "away_id", "home_pitcher_id", "away_pitcher_id", "game_status", "gametype",
    ]
    for s in SIDES:
        same_team = F.col(f"__{s}_form_team") == F.col(f"{s}_id")
        for name in TEAM_FORM:
            n = name.format(s=s)
            cols.append(F.when(same_team, F.col(n)).alias(n))
        cols += _starter_columns(s)
    wide = games.select(*cols)

    # Team-season rows grow with teams x seasons, not with games: after a
    # row-count check both per-side copies are broadcast, so the game rows
    # are not shuffled by (season, team) twice.
    stats = season_stats.select("season", "team_id", *sorted(set(SEASON_STATS.values()))).persist()
    small = stats.count() <= DEFAULT_BROADCAST_ROWS
    for s in SIDES:
        side = stats.select(
            F.col("season").alias(f"__{s}_season"),
            F.col("team_id").alias(f"__{s}_team"),
            *[F.col(source).alias(name.format(s=s)) for name, source in SEASON_STATS.items()],
        )
        if small:
            side = F.broadcast(side)
        wide = wide.join(
            side,
            (wide["season"] == side[f"__{s}_season"]) & (wide[f"{s}_id"] == side[f"__{s}_team"]),
            "left",
        ).drop(f"__{s}_season", f"__{s}_team")

    wide = wide.withColumns(
        {
            "win_pct_diff": difference("home_team_win_percentage_todate", "away_team_win_percentage_todate"),
            "team_payroll_diff": difference("home_team_payroll", "away_team_payroll"),
            "avg_team_age_diff": difference("avg_home_team_age", "avg_away_team_age"),
            "team_payroll_diff_z_score": difference("home_team_payroll_z_score", "away_team_payroll_z_score"),
            "last_updated_datetime": timestamp_ntz_literal(as_of),
        }
    )
    return wide.select(*[f.name for f in PREDICTION_FRAME.fields], "game_status", "gametype")


def modeling_frame(matchups: DataFrame) -> DataFrame:
    """Training frame: final regular-season games, 49 columns."""
    rows = matchups.where((F.col("game_status") == FINAL_STATUS) & (F.col("gametype") == REGULAR_SEASON))
    return rows.select(*[f.name for f in MODELING_FRAME.fields])


def prediction_frame(matchups: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Scoring frame: games starting after the run time, any status or type, 52 columns."""
    rows = matchups.where(F.col("gamedt") > timestamp_literal(as_of))
    return rows.select(*[f.name for f in PREDICTION_FRAME.fields])


def exclude_training_seasons(frame: DataFrame, seasons=EXCLUDED_TRAINING_SEASONS) -> DataFrame:
    """Training rows without the excluded seasons (features were built over all seasons)."""
    return frame.where(~F.col("season").isin(*seasons))


def forecast_horizon(frame: DataFrame, as_of: _dt.datetime, days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Games starting after ``as_of`` and dated strictly less than ``days`` after its date."""
    run_date = F.to_date(timestamp_literal(as_of))
    return frame.where(
        (F.col("gamedate") < F.date_add(run_date, days)) & (F.col("gamedt") > timestamp_literal(as_of))
    )


def attach_probable_pitchers(games: DataFrame, pitcher_features: DataFrame) -> DataFrame:
    """Each side's probable starter's pre-game ERA and innings, per stored game."""
    joined = games.select("gamepk", "home_pitcher_id", "away_pitcher_id").join(
        starters_by_game(pitcher_features), "gamepk", "left"
    )
    cols = ["gamepk"]
    for name in STARTER:
        for s in SIDES:
            cols.append(name.format(s=s))
    side_cols = _starter_columns("home") + _starter_columns("away")
    return joined.select("gamepk", *side_cols).select(*cols)


def attach_team_form(games: DataFrame, team_features: DataFrame) -> DataFrame:
    """Each side's pre-game record, runs and Pythagorean value, per stored game."""
    joined = games.select("gamepk", "home_id", "away_id").join(team_form_by_game(team_features), "gamepk", "left")
    names = [
        "total_{s}_team_wins_todate", "total_{s}_team_losses_todate", "{s}_team_win_percentage_todate",
        "total_{s}_team_runs_scored_todate", "total_{s}_team_runs_allowed_todate", "{s}_team_runs_per_game",
        "{s}_team_pythagorean_win_percentage", "total_{s}_team_games_played_season",
    ]
    cols = ["gamepk"]
    for s in SIDES:
        same_team = F.col(f"__{s}_form_team") == F.col(f"{s}_id")
        cols += [F.when(same_team, F.col(n.format(s=s))).alias(n.format(s=s)) for n in names]
    out = joined.select(*cols)
    return out.withColumn(
        "win_pct_diff", difference("home_team_win_percentage_todate", "away_team_win_percentage_todate")
    )
