"""Constants and defaults shared by the jobs.

Values that define the forecasting rules (status codes, excluded seasons, the
model's feature list and search space) live here so a job can be reconfigured
without touching its logic.
"""

from __future__ import annotations

import datetime as _dt

# Run time used when a job is started without an explicit ``as_of``: the last
# fetch of the bundled landing (2025-07-20) at noon UTC.  Jobs take ``as_of``
# as a parameter so that a scheduled run passes its own clock reading.
DEFAULT_AS_OF = _dt.datetime(2025, 7, 20, 12, 0, 0)

# Default day for standings reports.
DEFAULT_STANDINGS_DATE = _dt.date(2025, 7, 1)

# Status codes of postponed or cancelled games; these versions never reach the
# stored games table.
POSTPONED_STATUSES = ("DR", "DI", "CR", "D")

FINAL_STATUS = "F"
LIVE_STATUS = "I"
REGULAR_SEASON = "R"

# Days around the run date that the schedule ingest reads.
INGEST_DAYS_BACK = 30
INGEST_DAYS_AHEAD = 30

# Forecasts cover games dated less than this many days after the run date.
FORECAST_HORIZON_DAYS = 7

# Seasons left out of training: the first loaded season and the two seasons
# disturbed by the pandemic.
EXCLUDED_TRAINING_SEASONS = (2017, 2020, 2021)

# Previous-season wins are prorated to a full schedule for these seasons.
PRORATED_SEASONS = (2021,)
FULL_SEASON_GAMES = 162

# Value that replaces a missing model feature, in training and in scoring.
MISSING_FEATURE_VALUE = -1000.0

# Model input: the 14 configured features, in order.
MODEL_FEATURES = (
    "home_team_pythagorean_win_percentage",
    "away_team_pythagorean_win_percentage",
    "home_pitcher_era_season",
    "away_pitcher_era_season",
    "home_pitcher_era_previous_season",
    "away_pitcher_era_previous_season",
    "total_home_team_wins_last_season",
    "total_away_team_wins_last_season",
    "home_team_payroll_z_score",
    "away_team_payroll_z_score",
    "team_payroll_diff_z_score",
    "total_home_team_games_played_season",
    "avg_home_team_age",
    "avg_away_team_age",
)

# Hyper-parameter search space: name -> (type, low, high, scale).
SEARCH_SPACE = {
    "n_estimators": ("int", 50, 500, "uniform"),
    "max_depth": ("int", 1, 2, "uniform"),
    "alpha": ("real", 0.01, 10.0, "log-uniform"),
    "learning_rate": ("real", 0.0, 0.5, "uniform"),
}
SEARCH_TRIALS = 50
CV_FOLDS = 5

# Seed and share of the train/test split.
SPLIT_SEED = 412
TEST_SHARE = 0.25

# Default candidate for a single fit.
DEFAULT_CANDIDATE = {"n_estimators": 100, "max_depth": 2, "learning_rate": 0.1}

CALIBRATION_BINS = 25
