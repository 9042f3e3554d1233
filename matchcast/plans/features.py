"""The staged, intermediate and frame tables of one run, built lazily from the stored games."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.columns import timestamp_literal
from matchcast.operators.joins import broadcast_if_small
from matchcast.operators.reshape import unpivot_sides
from matchcast.plans import frames, pitchers, staging, team_games, team_seasons
from matchcast.schemas import SIDES
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources import tables


class FeatureTables:
    """Every table of the feature build, from stored games, the team lookup and payrolls.

    Nothing is computed until a method's DataFrame is used; each method
    composes the plan of the tables it needs, so Catalyst sees one query.
    """

    def __init__(self, spark: SparkSession, endpoint: DataFrame, teams: DataFrame, payroll: DataFrame,
                 as_of: _dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.as_of = as_of
        self.endpoint, self.teams, self.payroll = endpoint, teams, payroll
        self.games = staging.typed_games(endpoint, as_of)

    @classmethod
    def from_folder(cls, spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> FeatureTables:
        """Tables built from the stored tables in ``tables_dir``."""
        return cls(
            spark, tables.schedule_endpoint(spark, tables_dir), tables.team_ids(spark, tables_dir),
            tables.payroll_tables(spark, tables_dir), as_of,
        )

    def staged(self) -> DataFrame:
        return staging.stage_schedule(self.endpoint, self.teams, self.as_of)

    def team_rows(self) -> DataFrame:
        return team_games.games_by_team(self.games)

    def team_features(self) -> DataFrame:
        return team_games.team_game_features(self.games)

    def pitcher_features(self, innings: str = "decimal") -> DataFrame:
        return pitchers.pitcher_features(self.games, innings)

    def season_stats(self) -> DataFrame:
        return team_seasons.team_season_statistics(self.teams, self.payroll, self.team_rows())

    def matchups(self) -> DataFrame:
        # An unannounced starter matches no game's side, so those starts need no totals.
        starts = pitchers.unpivoted(self.games).where(F.col("pitcher_id").isNotNull())
        return frames.matchup_features(
            self.staged(), self.team_features(), pitchers.features_of_starts(starts), self.season_stats(), self.as_of
        )

    def matchups_of(self, games: DataFrame) -> DataFrame:
        """``matchups`` of some rows of ``staged``, from the history of their teams and starters alone.

        Forecasts cover a few days, so their features need a small part of the
        stored games: both teams' games of the season and the one before, and
        all starts of the announced pitchers.
        """
        games = games.persist()
        sides = unpivot_sides(
            games, ["season"], [{"team_id": F.col(f"{s}_id"), "pitcher_id": F.col(f"{s}_pitcher_id")} for s in SIDES]
        )
        seasons = broadcast_if_small(sides.select("team_id", "season").distinct())
        seasons_before = seasons.withColumn("season", F.col("season") - 1)
        starters = broadcast_if_small(sides.select("pitcher_id").distinct())
        team_rows = team_games.unpivoted(self.games)
        return frames.matchup_features(
            games,
            team_games.features_of_team_rows(team_rows.join(seasons, ["team_id", "season"], "left_semi")),
            pitchers.features_of_starts(pitchers.unpivoted(self.games).join(starters, "pitcher_id", "left_semi")),
            team_seasons.team_season_statistics(
                self.teams, self.payroll, team_rows.join(seasons_before, ["team_id", "season"], "left_semi").dropDuplicates()
            ),
            self.as_of,
        )

    def horizon_frame(self) -> DataFrame:
        """The rows of ``prediction_frame`` in the forecast horizon."""
        horizon = frames.forecast_horizon(self.staged(), self.as_of)
        return frames.prediction_frame(self.matchups_of(horizon), self.as_of)

    def modeling_frame(self) -> DataFrame:
        return frames.modeling_frame(self.matchups())

    def prediction_frame(self) -> DataFrame:
        to_play = self.staged().where(F.col("gamedt") > timestamp_literal(self.as_of))
        return frames.prediction_frame(self.matchups_of(to_play), self.as_of)
