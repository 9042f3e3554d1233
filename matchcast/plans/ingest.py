"""Schedule ingest: landed responses -> flat game versions -> merged stored games.

The daily run reads the responses landed up to its run time, keeps regular
season game versions that were neither postponed nor suspended, picks the
newest version of each game and upserts it into the stored games table.
Replaying the same responses gives the same table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import day_bucket, lenient_number, timestamp_literal, utc_instant, whole_number
from matchcast.operators.upsert import latest_per_key, upsert
from matchcast.schemas import SCHEDULE_ENDPOINT
from matchcast.settings import (
    FINAL_STATUS,
    INGEST_DAYS_AHEAD,
    INGEST_DAYS_BACK,
    LIVE_STATUS,
    POSTPONED_STATUSES,
    REGULAR_SEASON,
)
from matchcast.sources import responses as landed

STORED_COLUMNS = [f.name for f in SCHEDULE_ENDPOINT.fields]

# Newest version first: later fetch, then later landing.
VERSION_ORDER = ("fetched_at", "response_id")


def landed_until(responses: DataFrame, as_of: _dt.datetime | None) -> DataFrame:
    if as_of is None:
        return responses
    return responses.where(F.col("fetched_at") <= timestamp_literal(as_of))


def is_postponed(status: str = "game_status"):
    return F.col(status).isin(*POSTPONED_STATUSES)


def filter_status(games: DataFrame, mode: str) -> DataFrame:
    """``final`` keeps status F; ``scheduled`` keeps everything else; any other mode keeps all."""
    if mode == "final":
        return games.where(F.col("game_status") == FINAL_STATUS)
    if mode == "scheduled":
        return games.where(~F.col("game_status").eqNullSafe(FINAL_STATUS))
    return games


def drop_postponed_and_suspended(versions: DataFrame) -> DataFrame:
    """Drop postponed or cancelled versions and game objects carrying a ``resumeDate`` key."""
    return versions.where(~F.coalesce(is_postponed(), F.lit(False)) & ~F.col("has_resume_key"))


def kept_versions(responses: DataFrame, as_of: _dt.datetime | None,
                  game_types: Sequence[str] = (REGULAR_SEASON,)) -> DataFrame:
    """Flat game versions that the upsert may apply."""
    versions = landed.flatten(landed_until(responses, as_of))
    versions = versions.where(F.col("gametype").isin(*game_types))
    return drop_postponed_and_suspended(versions)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Newest version of each game, as a stored row (32 columns)."""
    # A version's stored update time is its fetch time.
    order = ("last_updated_datetime", "response_id")
    latest = latest_per_key(versions.select("response_id", *STORED_COLUMNS), ["gamepk"], order)
    return latest.select(*STORED_COLUMNS)


def ingest(stored: DataFrame, responses: DataFrame, as_of: _dt.datetime | None,
           game_types: Sequence[str] = (REGULAR_SEASON,)) -> DataFrame:
    """The stored games table after merging the responses landed up to ``as_of``.

    The upsert persists the newest versions (one row per game), so the JSON
    parse behind them runs once.
    """
    updates = newest_versions(kept_versions(responses, as_of, game_types))
    return upsert(stored.select(*STORED_COLUMNS), updates, ["gamepk"], check_keys=False)


def scan_window(responses: DataFrame, as_of: _dt.datetime, back: int = INGEST_DAYS_BACK,
                ahead: int = INGEST_DAYS_AHEAD, game_types: Sequence[str] = (REGULAR_SEASON,)) -> DataFrame:
    """Newest version of each game dated within ``[date(as_of) - back, date(as_of) + ahead]``."""
    run_date = F.to_date(timestamp_literal(as_of))
    versions = landed.flatten(landed_until(responses, as_of)).where(
        F.col("gamedate").between(F.date_sub(run_date, back), F.date_add(run_date, ahead))
        & F.col("gametype").isin(*game_types)
    )
    return newest_versions(versions)


def final_outcomes(responses: DataFrame) -> DataFrame:
    """Each game's result from its newest version; scores and winner only when final."""
    result = ["gamepk", "game_status", "home_score", "away_score", "home_win"]
    versions = landed.flatten(responses, starters=False).select(*VERSION_ORDER, *result)
    return latest_per_key(versions, ["gamepk"], VERSION_ORDER).select(*result)


def latest_game_versions(responses: DataFrame) -> DataFrame:
    """Per game: number of versions, distinct fetch times, first and last fetch, latest status, statuses seen."""
    versions = landed.flatten(responses, starters=False)
    return versions.groupBy("gamepk").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("fetched_at").alias("distinct_responses"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("game_status", F.struct("fetched_at", "response_id")).alias("latest_status"),
        F.array_sort(F.collect_set("game_status")).alias("statuses"),
    )


def score_corrections(responses: DataFrame) -> DataFrame:
    """Final games whose score or winner changed between landed versions.

    Per game, its final versions are ordered by fetch time then landing; the
    result keeps games with more than one distinct (home score, away score,
    winner) triple, NULL counting as a value.  A game's many versions are
    reduced to one row per triple, and those to one row per game, so the
    responses are parsed once and no game is large in any task.
    """
    finals = landed.flatten(responses, starters=False).where(F.col("game_status") == FINAL_STATUS)
    order = F.struct("fetched_at", "response_id")
    result = ["home_score", "away_score", "home_win"]
    triples = finals.groupBy("gamepk", *result).agg(F.min(order).alias("from"), F.max(order).alias("until"))
    games = triples.groupBy("gamepk").agg(
        F.min_by(F.struct(*result), "from").alias("first"),
        F.max_by(F.struct(*result), "until").alias("last"),
        F.sort_array(F.collect_list("from")).alias("starts"),
    )
    # The second result to appear is the first correction.
    return games.where(F.size("starts") > 1).select(
        "gamepk",
        F.col("first.home_score").alias("first_home_score"),
        F.col("first.away_score").alias("first_away_score"),
        F.col("last.home_score").alias("last_home_score"),
        F.col("last.away_score").alias("last_away_score"),
        F.col("first.home_win").alias("first_home_win"),
        F.col("last.home_win").alias("last_home_win"),
        F.col("starts")[1]["fetched_at"].alias("corrected_at"),
    )


def parse_game_times(responses: DataFrame) -> DataFrame:
    """Typed start time and official date per distinct (game, start text, date text)."""
    games = landed.game_objects(responses, landed.RESULTS_SCHEMA).select(
        whole_number("game.gamePk").alias("gamepk"),
        F.col("game.gameDate").alias("__dt_text"),
        F.col("game.officialDate").alias("__date_text"),
    ).dropDuplicates()
    gamedt = utc_instant("__dt_text")
    gamedate = F.to_date("__date_text", "yyyy-MM-dd")
    # The UTC calendar day of the start, independent of the session zone.
    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), day_bucket(gamedt).cast("int"))
    return games.select(
        "gamepk",
        gamedt.alias("gamedt"),
        gamedate.alias("gamedate"),
        (utc_day > gamedate).alias("next_utc_day"),
    )


def probable_pitcher_lines(responses: DataFrame) -> DataFrame:
    """Announced starters' game and season lines per response, game and side."""
    games = landed.game_objects(responses)
    sides = F.array(
        *[
            F.struct(F.lit(s).alias("side"), F.col("game.teams")[s]["probablePitcher"].alias("p"))
            for s in ("home", "away")
        ]
    )
    rows = games.select("response_id", whole_number("game.gamePk").alias("gamepk"), F.inline(sides))
    rows = rows.where(F.col("p").isNotNull())

    def line(pos: int, field: str):
        return lenient_number(F.get(F.col("p.stats"), pos)["stats"][field])

    return rows.select(
        "response_id", "gamepk", "side",
        whole_number("p.id").alias("pitcher_id"),
        F.col("p.fullName").alias("fullname"),
        line(landed.GAME_LINE, "era").alias("game_era"),
        line(landed.GAME_LINE, "inningsPitched").alias("game_innings"),
        line(landed.GAME_LINE, "earnedRuns").alias("game_earned_runs"),
        line(landed.SEASON_LINE, "era").alias("season_era"),
        line(landed.SEASON_LINE, "inningsPitched").alias("season_innings"),
        line(landed.SEASON_LINE, "earnedRuns").alias("season_earned_runs"),
    )


def response_ingest_report(responses: DataFrame) -> DataFrame:
    """Per valid response: games held, and how many were dropped and why.

    Counted inside each parsed response, so nothing is shuffled.  A kept game
    without a status counts as kept only.
    """

    def fate(game):
        status = game["status"]["statusCode"]
        return (
            F.when(status.isin(*POSTPONED_STATUSES), "postponed")
            .when(game["resumeDate"].isNotNull(), "resumed")
            .when(~game["gameType"].eqNullSafe(REGULAR_SEASON), "other_type")
            .when(status == FINAL_STATUS, "final")
            .when(status == LIVE_STATUS, "live")
            .when(status.isNotNull(), "scheduled")
            .otherwise("kept")
        )

    def n(*fates):
        return F.size(F.filter("fates", lambda f: f.isin(*fates))).cast("int")

    return landed.games_by_response(responses).select("response_id", F.transform("games", fate).alias("fates")).select(
        "response_id",
        F.size("fates").cast("int").alias("games"),
        n("postponed").alias("postponed"),
        n("resumed").alias("resumed"),
        n("other_type").alias("other_type"),
        n("final", "live", "scheduled", "kept").alias("kept"),
        n("final").alias("final"),
        n("live").alias("live"),
        n("scheduled").alias("scheduled"),
    )


def stale_scheduled_games(stored: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Stored games still not final a day after their start."""
    now = timestamp_literal(as_of)
    overdue = stored.where(
        ~F.col("game_status").eqNullSafe(FINAL_STATUS)
        & (F.col("gamedt") < now - F.expr("INTERVAL 24 HOURS"))
    )
    hours = F.floor((F.unix_micros(now) - F.unix_micros("gamedt")) / F.lit(3_600_000_000)).cast("long")
    return overdue.select("gamepk", "gamedate", "gamedt", "game_status", "last_updated_datetime",
                          hours.alias("hours_overdue"))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.

def _side_sql(s: str) -> str:
    p = f"$.teams.{s}.probablePitcher"
    return f"""
    CAST(json_extract_string(game, '$.teams.{s}.team.id') AS BIGINT) AS {s}_id,
    CASE WHEN json_extract_string(game, '$.status.statusCode') = 'F'
         THEN CAST(json_extract_string(game, '$.teams.{s}.score') AS INTEGER) END AS {s}_score,
    CAST(json_extract_string(game, '$.teams.{s}.leagueRecord.wins') AS INTEGER) AS {s}_wins,
    CAST(json_extract_string(game, '$.teams.{s}.leagueRecord.losses') AS INTEGER) AS {s}_losses,
    json_extract_string(game, '$.teams.{s}.leagueRecord.pct') AS {s}_pct,
    CAST(json_extract_string(game, '{p}.id') AS BIGINT) AS {s}_pitcher_id,
    json_extract_string(game, '{p}.fullName') AS {s}_pitcher_fullname,
    TRY_CAST(json_extract_string(game, '{p}.stats[3].stats.era') AS DOUBLE) AS {s}_pitcher_era_postgame,
    TRY_CAST(json_extract_string(game, '{p}.stats[3].stats.inningsPitched') AS DOUBLE) AS {s}_pitcher_innings_pitched_postgame,
    TRY_CAST(json_extract_string(game, '{p}.stats[1].stats.inningsPitched') AS DOUBLE) AS {s}_pitcher_innings_pitched_game,
    TRY_CAST(json_extract_string(game, '{p}.stats[3].stats.earnedRuns') AS DOUBLE) AS {s}_pitcher_earned_runs_postgame,
    TRY_CAST(json_extract_string(game, '{p}.stats[1].stats.earnedRuns') AS DOUBLE) AS {s}_pitcher_earned_runs_game"""


VALID_RESPONSES_SQL = """
SELECT * FROM schedule_responses
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.dates') = 'ARRAY'
"""

GAME_OBJECTS_SQL = f"""
SELECT response_id, fetched_at, unnest(json_extract(body, '$.dates[*].games[*]')) AS game
FROM ({VALID_RESPONSES_SQL})
"""

FLAT_GAMES_SQL = f"""
SELECT response_id, fetched_at,
    list_contains(json_keys(game), 'resumeDate') AS has_resume_key,
    CAST(json_extract_string(game, '$.gamePk') AS BIGINT) AS gamepk,
    json_extract_string(game, '$.calendarEventID') AS calendar_event_id,
    CAST(json_extract_string(game, '$.officialDate') AS DATE) AS gamedate,
    CAST(json_extract_string(game, '$.gameDate') AS TIMESTAMPTZ) AS gamedt,
    json_extract_string(game, '$.gameType') AS gametype,
    json_extract_string(game, '$.status.statusCode') AS game_status,
    CASE WHEN json_extract_string(game, '$.status.statusCode') = 'F'
         THEN CAST(json_extract_string(game, '$.teams.home.isWinner') AS BOOLEAN) END AS home_win,
    fetched_at AS last_updated_datetime,
    {_side_sql("home")},
    {_side_sql("away")}
FROM ({GAME_OBJECTS_SQL})
"""

_STORED = ", ".join(STORED_COLUMNS)

QUARANTINED_RESPONSES_SQL = """
SELECT response_id, fetched_at, http_status,
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN body IS NULL THEN 'null_body'
         WHEN NOT json_valid(body) THEN 'malformed_json'
         WHEN json_type(body, '$.dates') IS DISTINCT FROM 'ARRAY' THEN 'no_dates' END AS reason,
    CAST(length(body) AS INTEGER) AS body_length
FROM schedule_responses
WHERE http_status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body, '$.dates') IS DISTINCT FROM 'ARRAY'
"""

SCAN_WINDOW_SQL = f"""
SELECT {_STORED} FROM ({FLAT_GAMES_SQL})
WHERE fetched_at <= TIMESTAMPTZ '2025-07-20 12:00:00+00'
  AND gamedate BETWEEN DATE '2025-06-20' AND DATE '2025-08-19' AND gametype IN ('R')
QUALIFY row_number() OVER (PARTITION BY gamepk ORDER BY fetched_at DESC, response_id DESC) = 1
"""

FILTER_GAMES_BY_STATUS_SQL = """
SELECT *, 'final' AS mode FROM schedule_endpoint WHERE game_status = 'F'
UNION ALL
SELECT *, 'scheduled' FROM schedule_endpoint WHERE game_status IS DISTINCT FROM 'F'
UNION ALL
SELECT *, 'any' FROM schedule_endpoint
"""

DROP_POSTPONED_AND_SUSPENDED_SQL = f"""
SELECT response_id, gamepk, game_status, fetched_at FROM ({FLAT_GAMES_SQL})
WHERE game_status NOT IN ('DR', 'DI', 'CR', 'D') AND NOT has_resume_key
"""

FINAL_OUTCOMES_SQL = f"""
SELECT gamepk, game_status, home_score, away_score, home_win FROM ({FLAT_GAMES_SQL})
QUALIFY row_number() OVER (PARTITION BY gamepk ORDER BY fetched_at DESC, response_id DESC) = 1
"""

LATEST_GAME_VERSIONS_SQL = f"""
SELECT gamepk, COUNT(*) AS versions, COUNT(DISTINCT fetched_at) AS distinct_responses,
    MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at,
    arg_max(game_status, (fetched_at, response_id)) AS latest_status,
    list_sort(list(DISTINCT game_status)) AS statuses
FROM ({FLAT_GAMES_SQL})
GROUP BY gamepk
"""

SCORE_CORRECTIONS_SQL = f"""
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY gamepk ORDER BY fetched_at, response_id) AS k,
           COUNT(*) OVER (PARTITION BY gamepk) AS n
    FROM ({FLAT_GAMES_SQL}) WHERE game_status = 'F'
), firsts AS (SELECT * FROM f WHERE k = 1), lasts AS (SELECT * FROM f WHERE k = n),
changes AS (
    SELECT f.gamepk, MIN(f.k) AS k FROM f JOIN firsts USING (gamepk)
    WHERE f.home_score IS DISTINCT FROM firsts.home_score OR f.away_score IS DISTINCT FROM firsts.away_score
       OR f.home_win IS DISTINCT FROM firsts.home_win
    GROUP BY f.gamepk
)
SELECT c.gamepk, a.home_score AS first_home_score, a.away_score AS first_away_score,
    b.home_score AS last_home_score, b.away_score AS last_away_score,
    a.home_win AS first_home_win, b.home_win AS last_home_win, x.fetched_at AS corrected_at
FROM changes c JOIN firsts a USING (gamepk) JOIN lasts b USING (gamepk) JOIN f x ON x.gamepk = c.gamepk AND x.k = c.k
"""

PARSE_GAME_TIMES_SQL = f"""
SELECT DISTINCT CAST(json_extract_string(game, '$.gamePk') AS BIGINT) AS gamepk,
    CAST(json_extract_string(game, '$.gameDate') AS TIMESTAMPTZ) AS gamedt,
    CAST(json_extract_string(game, '$.officialDate') AS DATE) AS gamedate,
    CAST(substr(json_extract_string(game, '$.gameDate'), 1, 10) AS DATE)
        > CAST(json_extract_string(game, '$.officialDate') AS DATE) AS next_utc_day
FROM ({GAME_OBJECTS_SQL})
"""

PROBABLE_PITCHER_LINES_SQL = f"""
WITH s AS (
    SELECT response_id, CAST(json_extract_string(game, '$.gamePk') AS BIGINT) AS gamepk, 'home' AS side,
           json_extract(game, '$.teams.home.probablePitcher') AS p FROM ({GAME_OBJECTS_SQL})
    UNION ALL
    SELECT response_id, CAST(json_extract_string(game, '$.gamePk') AS BIGINT), 'away',
           json_extract(game, '$.teams.away.probablePitcher') FROM ({GAME_OBJECTS_SQL})
)
SELECT response_id, gamepk, side, CAST(json_extract_string(p, '$.id') AS BIGINT) AS pitcher_id,
    json_extract_string(p, '$.fullName') AS fullname,
    TRY_CAST(json_extract_string(p, '$.stats[1].stats.era') AS DOUBLE) AS game_era,
    TRY_CAST(json_extract_string(p, '$.stats[1].stats.inningsPitched') AS DOUBLE) AS game_innings,
    TRY_CAST(json_extract_string(p, '$.stats[1].stats.earnedRuns') AS DOUBLE) AS game_earned_runs,
    TRY_CAST(json_extract_string(p, '$.stats[3].stats.era') AS DOUBLE) AS season_era,
    TRY_CAST(json_extract_string(p, '$.stats[3].stats.inningsPitched') AS DOUBLE) AS season_innings,
    TRY_CAST(json_extract_string(p, '$.stats[3].stats.earnedRuns') AS DOUBLE) AS season_earned_runs
FROM s WHERE p IS NOT NULL AND json_type(p) = 'OBJECT'
"""

RESPONSE_INGEST_REPORT_SQL = f"""
WITH g AS (
    SELECT response_id, json_extract_string(game, '$.status.statusCode') AS st,
           json_extract_string(game, '$.gameType') AS gt,
           list_contains(json_keys(game), 'resumeDate') AS rk
    FROM ({GAME_OBJECTS_SQL})
), c AS (
    SELECT *, coalesce(st IN ('DR', 'DI', 'CR', 'D'), false) AS pp FROM g
), d AS (
    SELECT *, (NOT pp AND rk) AS rs, (NOT pp AND NOT rk AND gt IS DISTINCT FROM 'R') AS ot FROM c
), e AS (
    SELECT *, NOT pp AND NOT rs AND NOT ot AS kp FROM d
), r AS (
    SELECT response_id, COUNT(*) AS games, COUNT(*) FILTER (WHERE pp) AS postponed,
        COUNT(*) FILTER (WHERE rs) AS resumed, COUNT(*) FILTER (WHERE ot) AS other_type,
        COUNT(*) FILTER (WHERE kp) AS kept, COUNT(*) FILTER (WHERE kp AND st = 'F') AS final,
        COUNT(*) FILTER (WHERE kp AND st = 'I') AS live,
        COUNT(*) FILTER (WHERE kp AND st IS DISTINCT FROM 'F' AND st IS DISTINCT FROM 'I') AS scheduled
    FROM e GROUP BY response_id
)
SELECT v.response_id, CAST(coalesce(games, 0) AS INTEGER) AS games, CAST(coalesce(postponed, 0) AS INTEGER) AS postponed,
    CAST(coalesce(resumed, 0) AS INTEGER) AS resumed, CAST(coalesce(other_type, 0) AS INTEGER) AS other_type,
    CAST(coalesce(kept, 0) AS INTEGER) AS kept, CAST(coalesce(final, 0) AS INTEGER) AS final,
    CAST(coalesce(live, 0) AS INTEGER) AS live, CAST(coalesce(scheduled, 0) AS INTEGER) AS scheduled
FROM ({VALID_RESPONSES_SQL}) v LEFT JOIN r USING (response_id)
"""

STALE_SCHEDULED_GAMES_SQL = """
SELECT gamepk, gamedate, gamedt, game_status, last_updated_datetime,
    CAST(floor((epoch_us(TIMESTAMPTZ '2025-07-20 12:00:00+00') - epoch_us(gamedt)) / 3600000000.0) AS BIGINT) AS hours_overdue
FROM schedule_endpoint
WHERE game_status IS DISTINCT FROM 'F' AND gamedt < TIMESTAMPTZ '2025-07-19 12:00:00+00'
"""

INGEST_SCHEDULE_SQL = f"""
WITH u AS (
    SELECT {_STORED} FROM ({FLAT_GAMES_SQL})
    WHERE fetched_at <= TIMESTAMPTZ '2025-07-20 12:00:00+00' AND gametype IN ('R')
      AND game_status NOT IN ('DR', 'DI', 'CR', 'D') AND NOT has_resume_key
    QUALIFY row_number() OVER (PARTITION BY gamepk ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT {_STORED} FROM schedule_endpoint WHERE gamepk NOT IN (SELECT gamepk FROM u)
UNION ALL
SELECT {_STORED} FROM u
"""
