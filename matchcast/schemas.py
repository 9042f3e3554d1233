"""Declared schemas of the stored and built tables.

Each built table is checked against its declaration before it is written
(``matchcast.operators.checks.contract_violations``); column order is free,
names and types must match.
"""

from __future__ import annotations

from pyspark.sql import types as T

SIDES = ("home", "away")

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _ddl(text: str) -> T.StructType:
    """Build a flat schema from ``name type, name type, ...`` (flat types only)."""
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def _side_pitcher_lines(side: str) -> str:
    return (
        f"{side}_pitcher_id bigint, {side}_pitcher_fullname string, "
        f"{side}_pitcher_era_postgame double, {side}_pitcher_innings_pitched_postgame double, "
        f"{side}_pitcher_innings_pitched_game double, {side}_pitcher_earned_runs_postgame double, "
        f"{side}_pitcher_earned_runs_game double"
    )


def _endpoint_side(side: str) -> str:
    return (
        f"{side}_id bigint, {side}_score int, {side}_wins int, {side}_losses int, "
        f"{side}_pct string, " + _side_pitcher_lines(side)
    )


# The stored flat games table: one row per game key, 32 columns.
SCHEDULE_ENDPOINT = _ddl(
    "gamepk bigint, calendar_event_id string, gamedate date, gamedt timestamp, "
    "gametype string, game_status string, home_win boolean, last_updated_datetime timestamp, "
    + _endpoint_side("home")
    + ", "
    + _endpoint_side("away")
)

TEAM_IDS = _ddl("team_id bigint, team_name string, team_abbr string, league_id bigint")

PAYROLL_TABLES = _ddl("season int, team string, total_aav bigint, avg_age double")

SCHEDULE_RESPONSES = _ddl(
    "response_id bigint, fetched_at timestamp, league_id bigint, team_id bigint, "
    "start_date date, end_date date, http_status int, body string"
)

# Responses that cannot be ingested, with the reason.
QUARANTINED_RESPONSES = _ddl(
    "response_id bigint, fetched_at timestamp, http_status int, reason string, body_length int"
)

COMPLETED_PREDICTIONS = _ddl(
    "season int, gamepk bigint, gamedate date, gamedt timestamp, home_id bigint, "
    "home_team_abbr string, away_id bigint, away_team_abbr string, home_win_prob double, "
    "home_win_predicted double, forecast_date date, forecast_datetime timestamp"
)

# Staged schedule: typed games with season and both teams' names (36 columns).
STAGED_SCHEDULE = _ddl(
    """season int, gamepk bigint, gamedate date, gamedt timestamp, gametype string,
    game_status string, home_id bigint, home_team_name string, home_team_abbr string,
    away_id bigint, away_team_name string, away_team_abbr string, home_win int,
    home_score int, away_score int, home_wins int, away_wins int, away_losses int,
    home_losses int, home_pct double, away_pct double, home_pitcher_id bigint,
    home_pitcher_fullname string, home_pitcher_era_postgame double,
    home_pitcher_innings_pitched_postgame double, home_pitcher_innings_pitched_game double,
    home_pitcher_earned_runs_game int, home_pitcher_earned_runs_postgame int,
    away_pitcher_id bigint, away_pitcher_fullname string, away_pitcher_era_postgame double,
    away_pitcher_innings_pitched_postgame double, away_pitcher_innings_pitched_game double,
    away_pitcher_earned_runs_game int, away_pitcher_earned_runs_postgame int,
    last_updated_datetime timestamp"""
)

# One row per team and game (23 columns).
TEAM_GAME_FEATURES = _ddl(
    """team_id bigint, season int, gamepk bigint, gamedate date, gamedt timestamp,
    gametype string, opponent bigint, game_status string, team_win int, team_score int,
    opponent_score int, home_game int, total_games_played bigint, total_team_wins bigint,
    total_team_losses bigint, team_win_pct double, total_team_runs_scored bigint,
    total_team_runs_allowed bigint, run_differential bigint, runs_per_game double,
    runs_allowed_per_game double, run_differential_per_game double,
    pythagorean_win_percentage double"""
)

# One row per probable starter and regular-season game (14 columns).
PITCHER_FEATURES = _ddl(
    """pitcher_id bigint, season int, pitcher_fullname string, gamepk bigint,
    gamedt timestamp, cumulative_innings_pitched_season double,
    cumulative_pitcher_earned_runs_season bigint, cumulative_innings_pitched_career double,
    cumulative_pitcher_earned_runs_career bigint, previous_season_innings_pitched double,
    previous_season_earned_runs bigint, pitcher_era_season double,
    pitcher_era_previous_season double, pitcher_era_career double"""
)

# One row per team and payroll season (8 columns).
TEAM_SEASON_STATISTICS = _ddl(
    """season int, team_id bigint, team_name string, team_abbr string,
    total_team_payroll bigint, z_score_payroll double, avg_team_age double,
    team_total_wins_last_season double"""
)

_FRAME_COLUMNS = """season int, gamedate date, gamepk bigint, home_team_abbr string,
    away_team_abbr string, home_win int, total_home_team_wins_todate bigint,
    total_home_team_losses_todate bigint, home_team_win_percentage_todate double,
    total_away_team_wins_todate bigint, total_away_team_losses_todate bigint,
    away_team_win_percentage_todate double, win_pct_diff double,
    home_pitcher_era_season double, away_pitcher_era_season double,
    home_pitcher_era_previous_season double, away_pitcher_era_previous_season double,
    home_pitcher_era_career double, away_pitcher_era_career double,
    home_pitcher_innings_pitched_season double, away_pitcher_innings_pitched_season double,
    home_pitcher_innings_pitched_career double, away_pitcher_innings_pitched_career double,
    total_home_team_runs_scored_todate bigint, total_home_team_runs_allowed_todate bigint,
    home_team_run_differential_per_game double, home_team_runs_per_game double,
    home_team_runs_allowed_per_game double, home_team_pythagorean_win_percentage double,
    total_home_team_games_played_season bigint, total_away_team_runs_scored_todate bigint,
    total_away_team_runs_allowed_todate bigint, away_team_run_differential_per_game double,
    away_team_runs_per_game double, away_team_runs_allowed_per_game double,
    away_team_pythagorean_win_percentage double, total_away_team_games_played_season bigint,
    away_team_payroll bigint, home_team_payroll bigint, team_payroll_diff bigint,
    total_home_team_wins_last_season double, avg_home_team_age double,
    total_away_team_wins_last_season double, avg_away_team_age double,
    avg_team_age_diff double, home_team_payroll_z_score double,
    away_team_payroll_z_score double, team_payroll_diff_z_score double,
    last_updated_datetime timestamp_ntz"""

# Training frame: one row per final regular-season game (49 columns).
MODELING_FRAME = _ddl(_FRAME_COLUMNS)

# Scoring frame: the training columns plus start time and team ids (52 columns).
PREDICTION_FRAME = _ddl(_FRAME_COLUMNS + ", gamedt timestamp, home_id bigint, away_id bigint")
