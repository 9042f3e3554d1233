"""Landed responses of the schedule service: validation and flattening.

A landed response is one row with the HTTP status and the JSON body.  Bodies
are parsed once, with an explicit schema holding only the fields the jobs use,
so the parser skips everything else and never copies game objects as text.

A suspended game carries a ``resumeDate`` key whose value may be null, and a
null value must still count as present.  The field is read as a variant, in
which a JSON null is a value, so it is NULL exactly when the key is absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.columns import lenient_number, utc_instant, whole_number
from matchcast.schemas import SIDES

_LINE = T.StructType(
    [
        T.StructField("era", T.StringType()),
        T.StructField("inningsPitched", T.StringType()),
        T.StructField("earnedRuns", T.StringType()),
    ]
)

_STARTER = T.StructField(
    "probablePitcher",
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("fullName", T.StringType()),
            T.StructField("stats", T.ArrayType(T.StructType([T.StructField("stats", _LINE)]))),
        ]
    ),
)

_TEAM_RESULT = T.StructType(
    [
        T.StructField("team", T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])),
        T.StructField("score", T.StringType()),
        T.StructField("isWinner", T.StringType()),
        T.StructField(
            "leagueRecord",
            T.StructType(
                [
                    T.StructField("wins", T.StringType()),
                    T.StructField("losses", T.StringType()),
                    T.StructField("pct", T.StringType()),
                ]
            ),
        ),
    ]
)

# One game object of the schedule feed (only the fields used downstream).  Values are read as text and
# converted later, so an oddly typed one never costs the rest of the response.
def _envelope(side: T.StructType) -> T.StructType:
    """Whole body: the dates list with its game objects."""
    game = T.StructType(
        [
            T.StructField("gamePk", T.StringType()),
            T.StructField("calendarEventID", T.StringType()),
            T.StructField("gameType", T.StringType()),
            T.StructField("gameDate", T.StringType()),
            T.StructField("officialDate", T.StringType()),
            T.StructField("status", T.StructType([T.StructField("statusCode", T.StringType())])),
            T.StructField("teams", T.StructType([T.StructField("home", side), T.StructField("away", side)])),
            T.StructField("resumeDate", T.VariantType()),
        ]
    )
    dates = T.ArrayType(T.StructType([T.StructField("games", T.ArrayType(game))]))
    return T.StructType([T.StructField("dates", dates)])


ENVELOPE_SCHEMA = _envelope(T.StructType([*_TEAM_RESULT.fields, _STARTER]))
# The starters' statistics are the largest part of a body; jobs that use none skip them.
RESULTS_SCHEMA = _envelope(_TEAM_RESULT)

_FAULT = "_corrupt_record"
_STRICT_JSON = {"allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _FAULT}

# Zero-based positions in a starter's ``stats`` list.
GAME_LINE = 1
SEASON_LINE = 3

REASON_HTTP = "http_status"
REASON_NULL_BODY = "null_body"
REASON_MALFORMED = "malformed_json"
REASON_NO_DATES = "no_dates"

def spread(responses: DataFrame) -> DataFrame:
    """Spread a few large landed files over all cores before the JSON parse.

    Landing folders on a cluster hold many files and are already split; a
    folder of one or two files would otherwise be parsed by one or two tasks.
    """
    spark = responses.sparkSession
    target = spark.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < target:
        return responses.repartition(target, "response_id")
    return responses


def _reason(env) -> Column:
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(REASON_HTTP))
        .when(F.col("body").isNull(), F.lit(REASON_NULL_BODY))
        .when(~env["is_json"], F.lit(REASON_MALFORMED))
        .when(env["dates"].isNull(), F.lit(REASON_NO_DATES))
    )


def with_envelope(responses: DataFrame, envelope: T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Add ``__env``, the parsed body (NULL unless the status is 200 and a body exists).

    The body is parsed in this one projection; later steps read the parsed
    column only through generators, which keeps the optimizer from copying
    the parse into pushed-down filters.  One pass reads the fields and tells
    whether the body is sound; only faulty and oddly typed bodies are read again.
    """
    body = F.col("body")
    # In brackets, a complete JSON value is a list of one; truncated, empty and trailing text are not.
    listed = T.StructType([T.StructField("bodies", T.ArrayType(envelope)), T.StructField(_FAULT, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"bodies":['), body, F.lit("]}")), listed, _STRICT_JSON)
    values = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))

    def env(is_json: Column, dates: Column) -> Column:
        return F.struct(F.coalesce(is_json, F.lit(False)).alias("is_json"), dates.alias("dates"))

    def checked(found: Column) -> Column:
        sound = env(F.size(found["bodies"]) == 1, F.get(found["bodies"], F.lit(0))["dates"])
        return F.when(found[_FAULT].isNull(), sound).otherwise(env(values == 1, F.from_json(body, envelope)["dates"]))

    # The lambda names the parsed body, so it is parsed once however often it is used.
    once = F.get(F.transform(F.array(parsed), checked), F.lit(0))
    return responses.withColumn("__env", F.when((F.col("http_status") == 200) & body.isNotNull(), once))


def classified(responses: DataFrame) -> DataFrame:
    """Every response with ``reason`` (NULL for a valid one) and ``body_length``.

    Reasons, checked in order: status other than 200, NULL body, body that is
    not one complete JSON value, JSON without a ``dates`` array.
    """
    keep = [c for c in responses.columns if c != "body"]
    parsed = with_envelope(responses, RESULTS_SCHEMA)
    facts = F.struct(_reason(F.col("__env")).alias("reason"), F.length("body").cast("int").alias("body_length"))
    return parsed.select(*keep, F.inline(F.array(facts)))


def quarantined(responses: DataFrame) -> DataFrame:
    """Responses that cannot be ingested, with the reason."""
    return (
        classified(responses)
        .where(F.col("reason").isNotNull())
        .select("response_id", "fetched_at", "http_status", "reason", "body_length")
    )


def games_by_response(responses: DataFrame) -> DataFrame:
    """``response_id`` and ``games``, the parsed game objects, of every valid response."""
    env = F.col("__env")
    facts = F.struct(_reason(env).alias("reason"), env["dates"].alias("dates"))
    parsed = with_envelope(spread(responses), RESULTS_SCHEMA).select("response_id", F.inline(F.array(facts)))
    lists = F.filter(F.transform("dates", lambda date: date["games"]), lambda games: games.isNotNull())
    return parsed.where("reason is null").select("response_id", F.flatten(lists).alias("games"))


def game_objects(responses: DataFrame, envelope: T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """One row per game object of every valid response, in order.

    Columns: the response's columns (without ``body``), ``date_pos``,
    ``game_pos``, ``game`` (parsed struct) and ``has_resume_key`` (the object
    has a ``resumeDate`` key, whatever its value).
    """
    keep = [c for c in responses.columns if c != "body"]
    parsed = with_envelope(spread(responses), envelope)
    env = F.col("__env")
    valid_dates = F.when(_reason(env).isNull(), env["dates"])
    dates = parsed.select(*keep, F.posexplode(valid_dates).alias("date_pos", "__date"))
    games = dates.select(*keep, "date_pos", F.posexplode("__date.games").alias("game_pos", "game"))
    return games.withColumn("has_resume_key", F.col("game.resumeDate").isNotNull())


def _line_value(stats: Column, position: int, field: str) -> Column:
    return lenient_number(F.get(stats, position)["stats"][field])


def flat_game_columns(starters: bool = True) -> list[Column]:
    """The 32 flat game columns, read from ``game`` (see ``game_objects``); 18 without the ``starters``."""
    g = F.col("game")
    status = g["status"]["statusCode"]
    is_final = status == F.lit("F")
    cols = [
        whole_number(g["gamePk"]).alias("gamepk"),
        g["calendarEventID"].alias("calendar_event_id"),
        F.to_date(g["officialDate"], "yyyy-MM-dd").alias("gamedate"),
        utc_instant(g["gameDate"]).alias("gamedt"),
        g["gameType"].alias("gametype"),
        status.alias("game_status"),
        F.when(is_final, g["teams"]["home"]["isWinner"].try_cast("boolean")).alias("home_win"),
        F.col("fetched_at").alias("last_updated_datetime"),
    ]
    for s in SIDES:
        side = g["teams"][s]
        cols += [
            whole_number(side["team"]["id"]).alias(f"{s}_id"),
            F.when(is_final, whole_number(side["score"]).try_cast("int")).alias(f"{s}_score"),
            whole_number(side["leagueRecord"]["wins"]).try_cast("int").alias(f"{s}_wins"),
            whole_number(side["leagueRecord"]["losses"]).try_cast("int").alias(f"{s}_losses"),
            side["leagueRecord"]["pct"].alias(f"{s}_pct"),
        ]
        if not starters:
            continue
        pitcher = side["probablePitcher"]
        stats = pitcher["stats"]
        cols += [
            whole_number(pitcher["id"]).alias(f"{s}_pitcher_id"),
            pitcher["fullName"].alias(f"{s}_pitcher_fullname"),
            _line_value(stats, SEASON_LINE, "era").alias(f"{s}_pitcher_era_postgame"),
            _line_value(stats, SEASON_LINE, "inningsPitched").alias(f"{s}_pitcher_innings_pitched_postgame"),
            _line_value(stats, GAME_LINE, "inningsPitched").alias(f"{s}_pitcher_innings_pitched_game"),
            _line_value(stats, SEASON_LINE, "earnedRuns").alias(f"{s}_pitcher_earned_runs_postgame"),
            _line_value(stats, GAME_LINE, "earnedRuns").alias(f"{s}_pitcher_earned_runs_game"),
        ]
    return cols


def flatten(responses: DataFrame, starters: bool = True) -> DataFrame:
    """One flat row per (response, game object) of all valid responses, unfiltered.

    Adds ``response_id``, ``fetched_at`` and ``has_resume_key`` in front of the
    32 stored-game columns; ``last_updated_datetime`` is the fetch time.  Without
    ``starters`` their columns are left out and not parsed.
    """
    games = game_objects(responses, ENVELOPE_SCHEMA if starters else RESULTS_SCHEMA)
    return games.select("response_id", "fetched_at", "has_resume_key", *flat_game_columns(starters))


def flatten_with_faults(responses: DataFrame) -> DataFrame:
    """The rows of ``flatten`` and ``quarantined`` together, from one parse of each body.

    Besides the columns of ``flatten`` there are ``http_status``, ``reason`` and
    ``body_length``.  A response that cannot be ingested has one row, with its reason
    and without a game; the rows of games have no reason.
    """
    env = F.col("__env")
    lists = F.filter(F.transform(env["dates"], lambda date: date["games"]), lambda games: games.isNotNull())
    reason = _reason(env)
    facts = F.struct(
        reason.alias("reason"), F.length("body").cast("int").alias("body_length"),
        F.when(reason.isNull(), F.flatten(lists)).alias("games"),
    )
    about = ["response_id", "fetched_at", "http_status"]
    parsed = with_envelope(spread(responses)).select(*about, F.inline(F.array(facts)))
    games = parsed.select(*about, "reason", "body_length", F.explode_outer("games").alias("game"))
    games = games.where("reason is not null or game is not null")
    return games.select(
        *about, "reason", "body_length", F.col("game.resumeDate").isNotNull().alias("has_resume_key"), *flat_game_columns()
    )


def read_landed_files(spark, path: str, http_status: int = 200) -> DataFrame:
    """Responses landed as one JSON file per fetch, in the landed-responses layout.

    For a landing where the fetcher writes each response body to its own
    file instead of a table row.  Each file becomes one response: the body
    is the whole file text, the fetch time is the file's modification time,
    and ``response_id`` is a stable hash of the file path, so versions fetched
    at the same instant still have a fixed order.  League, team and the
    requested window are not recorded in such files and are NULL.  Only
    successful responses are written this way, so ``http_status`` is given.
    """
    from matchcast.schemas import SCHEDULE_RESPONSES

    raw = spark.read.option("wholetext", True).text(path)
    meta = F.col("_metadata")
    cols = {
        "response_id": F.xxhash64(meta["file_path"]),
        "fetched_at": meta["file_modification_time"],
        "http_status": F.lit(http_status),
        "body": F.col("value"),
    }
    return raw.select(
        *[
            (cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEDULE_RESPONSES.fields
        ]
    )
