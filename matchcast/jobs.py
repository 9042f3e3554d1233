"""Runnable jobs: each takes a session and the folder of stored tables.

Every function reads the stored tables it needs from ``tables_dir`` and
returns a DataFrame without collecting it; writing jobs take an output folder
as well.  Run times default to ``settings.DEFAULT_AS_OF``; scheduled runs
pass their own.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators import checks, storage
from matchcast.operators.partitioned import PartitionedTable
from matchcast.plans import forecasts as _forecasts
from matchcast.plans import build, frames, games_table, incremental, learning, outlook, pitchers, staging, team_games, team_seasons
from matchcast.plans import ingest as _ingest
from matchcast.plans import model as _model
from matchcast.plans.features import FeatureTables
from matchcast.schemas import STAGED_SCHEDULE
from matchcast.session import checkpoint_root, run_folder
from matchcast.settings import DEFAULT_AS_OF, DEFAULT_STANDINGS_DATE
from matchcast.sources import responses as _landed
from matchcast.sources import tables


# --- staged and intermediate tables -------------------------------------------------


def stage_schedule(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staged schedule (36 columns), checked against its declared schema."""
    return checks.enforce_contract(FeatureTables.from_folder(spark, tables_dir, as_of).staged(), STAGED_SCHEDULE)


def attach_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.team_names_by_game(tables.schedule_endpoint(spark, tables_dir), tables.team_ids(spark, tables_dir))


def check_table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the staged schedule against its declared schema (none when it conforms)."""
    staged = FeatureTables.from_folder(spark, tables_dir).staged()
    return checks.contract_violations(spark, staged, STAGED_SCHEDULE)


def games_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureTables.from_folder(spark, tables_dir).team_rows()


def build_team_game_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from matchcast.schemas import TEAM_GAME_FEATURES

    return checks.enforce_contract(FeatureTables.from_folder(spark, tables_dir).team_features(), TEAM_GAME_FEATURES)


def team_running_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.team_running_record(FeatureTables.from_folder(spark, tables_dir).games)


def team_running_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.team_running_runs(FeatureTables.from_folder(spark, tables_dir).games)


def team_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.team_season_records(FeatureTables.from_folder(spark, tables_dir).team_rows())


def team_standings_as_of(spark: SparkSession, tables_dir: str,
                         on_date: _dt.date = DEFAULT_STANDINGS_DATE) -> DataFrame:
    ft = FeatureTables.from_folder(spark, tables_dir)
    return team_games.standings_as_of(ft.team_rows(), ft.teams, on_date)


def games_by_pitcher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pitchers.games_by_pitcher(FeatureTables.from_folder(spark, tables_dir).games)


def build_pitcher_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from matchcast.schemas import PITCHER_FEATURES

    return checks.enforce_contract(FeatureTables.from_folder(spark, tables_dir).pitcher_features(), PITCHER_FEATURES)


def pitcher_features_true_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureTables.from_folder(spark, tables_dir).pitcher_features(innings="thirds")


def pitcher_season_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pitchers.pitcher_season_to_date(FeatureTables.from_folder(spark, tables_dir).games)


def pitcher_career_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pitchers.pitcher_career_to_date(FeatureTables.from_folder(spark, tables_dir).games)


def pitcher_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pitchers.pitcher_season_totals(pitchers.games_by_pitcher(FeatureTables.from_folder(spark, tables_dir).games))


def pitcher_previous_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pitchers.pitcher_previous_season(FeatureTables.from_folder(spark, tables_dir).games)


def normalize_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_seasons.normalize_payroll(tables.payroll_tables(spark, tables_dir))


def team_payroll_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_seasons.team_payroll_seasons(tables.team_ids(spark, tables_dir), tables.payroll_tables(spark, tables_dir))


def payroll_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_seasons.payroll_z_scores(tables.team_ids(spark, tables_dir), tables.payroll_tables(spark, tables_dir))


def team_last_season_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    ft = FeatureTables.from_folder(spark, tables_dir)
    return team_seasons.team_last_season_wins(ft.teams, ft.payroll, ft.team_rows())


def build_team_season_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from matchcast.schemas import TEAM_SEASON_STATISTICS

    return checks.enforce_contract(FeatureTables.from_folder(spark, tables_dir).season_stats(), TEAM_SEASON_STATISTICS)


# --- frames ---------------------------------------------------------------------------


def matchup_features(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from matchcast.schemas import PREDICTION_FRAME

    m = FeatureTables.from_folder(spark, tables_dir, as_of).matchups()
    return m.select(*[f.name for f in PREDICTION_FRAME.fields])


def build_modeling_frame(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return FeatureTables.from_folder(spark, tables_dir, as_of).modeling_frame()


def build_prediction_frame(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return FeatureTables.from_folder(spark, tables_dir, as_of).prediction_frame()


def attach_probable_pitchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ft = FeatureTables.from_folder(spark, tables_dir)
    return frames.attach_probable_pitchers(ft.games, ft.pitcher_features())


def attach_team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    ft = FeatureTables.from_folder(spark, tables_dir)
    return frames.attach_team_form(ft.games, ft.team_features())


def exclude_training_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = FeatureTables.from_folder(spark, tables_dir).modeling_frame()
    return frames.exclude_training_seasons(frame).select("gamepk", "season", "home_win")


def forecast_horizon_games(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    frame = FeatureTables.from_folder(spark, tables_dir, as_of).prediction_frame()
    return frames.forecast_horizon(frame, as_of).select("gamepk", "gamedate", "gamedt", "home_id", "away_id")


def _both_frames(spark: SparkSession, tables_dir: str, as_of: _dt.datetime):
    ft = FeatureTables.from_folder(spark, tables_dir, as_of)
    matchups = ft.matchups()
    return [
        ("modeling_frame", frames.modeling_frame(matchups)),
        ("prediction_frame", frames.prediction_frame(matchups, as_of)),
    ]


def check_unique_gamepk(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Repeated game keys in both frames."""
    parts = [
        checks.repeated_keys(df).select(F.lit(name).alias("frame"), "gamepk", "occurrences")
        for name, df in _both_frames(spark, tables_dir, as_of)
    ]
    return parts[0].unionByName(parts[1])


def check_not_null_gamepk(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """NULL game keys and row counts of both frames."""
    parts = [
        checks.null_key_counts(df).select(F.lit(name).alias("frame"), "null_rows", "total_rows")
        for name, df in _both_frames(spark, tables_dir, as_of)
    ]
    return parts[0].unionByName(parts[1])


# --- ingest ---------------------------------------------------------------------------



def flatten_schedule_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed.flatten(tables.schedule_responses(spark, tables_dir))


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed.quarantined(tables.schedule_responses(spark, tables_dir))


def scan_schedule_window(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _ingest.scan_window(tables.schedule_responses(spark, tables_dir), as_of)


def filter_games_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games selected under each status mode, tagged with the mode."""
    stored = tables.schedule_endpoint(spark, tables_dir)
    parts = [
        _ingest.filter_status(stored, mode).withColumn("mode", F.lit(mode))
        for mode in ("final", "scheduled", "any")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def drop_postponed_and_suspended(spark: SparkSession, tables_dir: str) -> DataFrame:
    versions = _landed.flatten(tables.schedule_responses(spark, tables_dir), starters=False)
    return _ingest.drop_postponed_and_suspended(versions).select("response_id", "gamepk", "game_status", "fetched_at")


def final_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest.final_outcomes(tables.schedule_responses(spark, tables_dir))


def latest_game_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest.latest_game_versions(tables.schedule_responses(spark, tables_dir))


def score_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest.score_corrections(tables.schedule_responses(spark, tables_dir))


def parse_game_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest.parse_game_times(tables.schedule_responses(spark, tables_dir))


def probable_pitcher_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest.probable_pitcher_lines(tables.schedule_responses(spark, tables_dir))


def response_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest.response_ingest_report(tables.schedule_responses(spark, tables_dir))


def stale_scheduled_games(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _ingest.stale_scheduled_games(tables.schedule_endpoint(spark, tables_dir), as_of)


def ingest_schedule(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stored games table merged with the responses landed up to ``as_of`` (not written)."""
    return _ingest.ingest(
        tables.schedule_endpoint(spark, tables_dir), tables.schedule_responses(spark, tables_dir), as_of
    )


def games_table_versions(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """A version of the games table for each day with responses: its games by season, and which seasons it wrote.

    The table is built in the new folder ``table_root``, by default one under the
    shared checkpoint root, where any of its versions can be read again.
    """
    root = table_root or run_folder(spark, "games-by-day")
    return games_table.daily_versions(
        PartitionedTable(spark, f"{root}/games"), tables.schedule_endpoint(spark, tables_dir),
        tables.schedule_responses(spark, tables_dir), f"{root}/parsed",
    )


def incremental_team_features(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                              table_root: str | None = None) -> DataFrame:
    """The team-game table after the responses landed up to ``as_of``, rebuilt only where games changed.

    The table is kept at ``table_root`` and created there from the stored games if
    it has no version yet.  Without ``table_root`` it goes to a new folder under the
    shared checkpoint root.
    """
    stored, responses = tables.schedule_endpoint(spark, tables_dir), tables.schedule_responses(spark, tables_dir)
    before = staging.typed_games(stored, as_of)
    after = staging.typed_games(_ingest.ingest(stored, responses, as_of), as_of)
    table = PartitionedTable(spark, table_root or run_folder(spark, "team-games"))
    if not table.versions():
        table.write(team_games.team_game_features(before))
    return incremental.update_team_features(table, before, after)


# --- reports --------------------------------------------------------------------------


def next_game_forecast(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """When and against whom every team plays next, and its chance to win."""
    return outlook.next_game_forecast(
        tables.team_ids(spark, tables_dir), tables.schedule_endpoint(spark, tables_dir),
        tables.completed_predictions(spark, tables_dir), as_of,
    )


def feature_drift_report(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows, missing values, mean and deviation of each model input at training and at scoring."""
    ft = FeatureTables.from_folder(spark, tables_dir, as_of)
    training = frames.exclude_training_seasons(ft.modeling_frame()).where("home_win is not null")
    return outlook.feature_drift(training, frames.forecast_horizon(ft.prediction_frame(), as_of))


def payroll_match_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams and seasons that no payroll row matches, with the misspelt row that would."""
    ft = FeatureTables.from_folder(spark, tables_dir)
    return outlook.payroll_match_gaps(ft.teams, ft.payroll, ft.team_rows())


# --- published forecasts --------------------------------------------------------------



def _scored_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts.forecasts_with_outcomes(
        tables.completed_predictions(spark, tables_dir), tables.schedule_endpoint(spark, tables_dir)
    )


def predicted_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts.predicted_class(tables.completed_predictions(spark, tables_dir))


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts.brier_score(_scored_forecasts(spark, tables_dir))


def accuracy_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts.accuracy_score(_scored_forecasts(spark, tables_dir))


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts.calibration_curve(_scored_forecasts(spark, tables_dir))


def forecast_accuracy_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts.accuracy_by_forecast_date(_scored_forecasts(spark, tables_dir))


def latest_forecast_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts.latest_forecast_per_game(
        tables.completed_predictions(spark, tables_dir), tables.schedule_endpoint(spark, tables_dir)
    )


def publish_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table rebuilt by replaying every stored forecast as a keyed upsert."""
    return _forecasts.replay_published(tables.completed_predictions(spark, tables_dir))


# --- model ----------------------------------------------------------------------------

def model_rows(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Training rows: the frame without excluded seasons, features filled, labelled."""
    frame = frames.exclude_training_seasons(FeatureTables.from_folder(spark, tables_dir, as_of).modeling_frame())
    return _model.select_features(frame)


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model.assign_split(model_rows(spark, tables_dir))


def select_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_rows(spark, tables_dir)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).select("gamepk", "label", "split")


def _train_test(spark: SparkSession, tables_dir: str):
    rows = _model.sized_for_fitting(split_rows(spark, tables_dir))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def cross_validate_candidate(spark: SparkSession, tables_dir: str,
                             candidate=None, folds: int = _model.CV_FOLDS) -> DataFrame:
    """Stratified k-fold accuracy of one candidate on the train split (one row per fold)."""
    train, _ = _train_test(spark, tables_dir)
    train_folds = _model.sized_for_fitting(_model.assign_folds(train, folds))
    scores = _model.cross_validate(train_folds, candidate or _model.DEFAULT_CANDIDATE, folds)
    return spark.createDataFrame(scores, _model.FOLD_SCHEMA)


def fit_win_classifier(spark: SparkSession, tables_dir: str, candidate=None) -> DataFrame:
    """Fit on the train split and score the test split: gamepk, label, home_win_prob."""
    train, test = _train_test(spark, tables_dir)
    fitted = _model.fit(train, candidate or _model.DEFAULT_CANDIDATE)
    return _model.win_probability(fitted, test).select("gamepk", "label", "home_win_prob")


def model_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the win models trained on the tables in ``tables_dir``; scoring loads the newest published one."""
    return f"{checkpoint_root(spark).rstrip('/')}/win-models/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _search(spark: SparkSession, tables_dir: str, trials: int, folds: int):
    """Trial table of the search on the train split, and the best candidate fitted on all train rows."""
    train, _ = _train_test(spark, tables_dir)
    table, best = _model.tune(spark, _model.assign_folds(train, folds), trials, folds)
    return table, _model.fit(train, best)


def tune_win_classifier(spark: SparkSession, tables_dir: str, trials: int = _model.SEARCH_TRIALS,
                        folds: int = _model.CV_FOLDS) -> DataFrame:
    """Trial table of the hyper-parameter search on the train split.

    The best trial is refitted on all train rows and saved in a new folder
    under the shared checkpoint root; scoring goes on with the model it has.
    """
    table, fitted = _search(spark, tables_dir, trials, folds)
    _model.save_model(fitted, run_folder(spark, "models"))
    return table


def train_win_model(spark: SparkSession, tables_dir: str, models: str | None = None,
                    trials: int = _model.SEARCH_TRIALS, folds: int = _model.CV_FOLDS) -> DataFrame:
    """Whole training job: search, refit the best candidate on all train rows, publish the model.

    Returns the trial table with the folder the model was saved to.  From then on
    the scoring jobs load this model, unless they are given another folder of
    ``models``.
    """
    table, fitted = _search(spark, tables_dir, trials, folds)
    return table.withColumn("model_path", F.lit(_model.publish_model(fitted, models or model_root(spark, tables_dir))))


def current_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the newest published model; without one, the default candidate is fitted and published."""
    root = model_root(spark, tables_dir)
    found = storage.current_path(spark, root)
    if found:
        return found
    train, _ = _train_test(spark, tables_dir)
    return _model.publish_model(_model.fit(train), root)


def _dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``select_model_features`` with ``season`` and ``gamedate`` of their game, kept for several fits."""
    frame = frames.exclude_training_seasons(FeatureTables.from_folder(spark, tables_dir).modeling_frame())
    return _model.sized_for_fitting(_model.select_features(frame, keep=("season", "gamedate")))


def backtest_win_model(spark: SparkSession, tables_dir: str, candidate=None) -> DataFrame:
    """Forecasts of every season but the first by models that saw earlier seasons only."""
    return learning.backtest(_dated_rows(spark, tables_dir), candidate or _model.DEFAULT_CANDIDATE)


def backtest_report(spark: SparkSession, tables_dir: str, candidate=None) -> DataFrame:
    """Accuracy and Brier score of the backtest in every season."""
    return learning.season_scores(backtest_win_model(spark, tables_dir, candidate))


def update_win_model(spark: SparkSession, tables_dir: str, days: int = 30, candidate=None,
                     models: str | None = None) -> DataFrame:
    """Judge the current and an updated model on the latest ``days`` and publish the better one.

    Returns both models' forecasts of the judged games and which model was promoted.
    """
    judged, model = learning.update(_dated_rows(spark, tables_dir), days, candidate or _model.DEFAULT_CANDIDATE)
    _model.publish_model(model, models or model_root(spark, tables_dir))
    return judged


def horizon_rows(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Prediction-frame rows of the forecast horizon with model features filled."""
    return _model.fill_features(FeatureTables.from_folder(spark, tables_dir, as_of).horizon_frame())


def save_and_reload_model(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scores of the horizon games from the fitted model and from its saved-and-loaded copy."""
    train, _ = _train_test(spark, tables_dir)
    fitted = _model.fit(train)
    path = run_folder(spark, "models")
    _model.save_model(fitted, path)
    reloaded = _model.load_model(path)
    rows = horizon_rows(spark, tables_dir, as_of).withColumn("__row", F.monotonically_increasing_id()).persist()
    before = _model.win_probability(fitted, rows).select("__row", "gamepk", F.col("home_win_prob").alias("prob_before"))
    after = _model.win_probability(reloaded, rows).select("__row", F.col("home_win_prob").alias("prob_after"))
    return before.join(after, "__row").select("gamepk", "prob_before", "prob_after")


def score_win_probability(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Home-win probability of each horizon game from the saved model.

    Without ``model_path`` this is the model that the training and update jobs
    published last.
    """
    path = model_path or current_model_path(spark, tables_dir)
    return _model.win_probability(_model.load_model(path), horizon_rows(spark, tables_dir, as_of)).select(
        "gamepk", "home_win_prob"
    )


def model_report(spark: SparkSession, tables_dir: str, candidate=None, test_rows: DataFrame | None = None) -> DataFrame:
    """Accuracy, Brier score and calibration of a fitted model on the held-out split.

    The held-out split is reported as 'validation'; ``test_rows`` (model
    input rows with ``label``, e.g. a later season kept apart) add a 'test'
    split.
    """
    train, held_out = _train_test(spark, tables_dir)
    fitted = _model.fit(train, candidate or _model.DEFAULT_CANDIDATE)
    parts = [("validation", held_out)] + ([("test", test_rows)] if test_rows is not None else [])
    scored = None
    for name, rows in parts:
        part = _model.win_probability(fitted, rows).select(F.lit(name).alias("split"), "label", "home_win_prob")
        scored = part if scored is None else scored.unionByName(part)
    return _model.quality_report(scored)


def forecast_upcoming_games(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                            as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Published table after upserting today's forecasts of the horizon games."""
    from matchcast.operators.upsert import upsert

    path = model_path or current_model_path(spark, tables_dir)
    scored = _model.win_probability(_model.load_model(path), horizon_rows(spark, tables_dir, as_of))
    new_rows = _forecasts.publishable_forecasts(scored, as_of)
    published = tables.completed_predictions(spark, tables_dir).select(*_forecasts.PUBLISHED_COLUMNS)
    return upsert(published, new_rows, list(_forecasts.PUBLISHED_KEYS))


# --- scheduled runs -------------------------------------------------------------------

def build_all_tables(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                     wanted=tuple(build.TABLES), seed_path: str | None = None, out_root: str | None = None) -> DataFrame:
    """Replace the staged, feature and frame tables under ``out_root``; see ``plans.build.build_tables``."""
    return build.build_tables(
        spark, tables.schedule_endpoint(spark, tables_dir), tables.team_ids(spark, tables_dir),
        tables.payroll_tables(spark, tables_dir), as_of, out_root or run_folder(spark, "league-tables"), wanted, seed_path,
    )


def daily_refresh(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                  as_of: _dt.datetime = DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """The scheduled run; see ``plans.refresh.daily_refresh``.  Returns its report."""
    from matchcast.plans import refresh

    return refresh.daily_refresh(spark, tables_dir, out_root or run_folder(spark, "daily-refresh"), as_of, model_path)
