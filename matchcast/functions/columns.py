"""Scalar column expressions.

All are compositions of built-in ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.settings import FULL_SEASON_GAMES


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division as double that gives NULL for a zero or NULL denominator."""
    return F.try_divide(col_or(numerator).cast("double"), col_or(denominator).cast("double"))


def difference(left: Column | str, right: Column | str) -> Column:
    """Home minus away (NULL when either side is missing)."""
    return col_or(left) - col_or(right)


def pythagorean(scored: Column | str, allowed: Column | str) -> Column:
    """Pythagorean expectation 1 / (1 + (allowed / scored)^2); NULL when scored is 0."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(ratio(allowed, scored), F.lit(2.0)))


def era(earned_runs: Column | str, innings: Column | str) -> Column:
    """Earned-run average: 9 * earned runs per inning; NULL when innings are 0 or NULL."""
    return F.try_divide(F.lit(9.0) * col_or(earned_runs).cast("double"), col_or(innings).cast("double"))


def innings_as_thirds(innings: Column | str) -> Column:
    """Read baseball innings notation w.d (d outs) as w + d/3 innings."""
    c = col_or(innings).cast("decimal(12,1)")
    whole = F.floor(c)
    outs = F.round((c - whole) * 10)
    return whole.cast("double") + outs.cast("double") / F.lit(3.0)


def season_of(gamedate: Column | str) -> Column:
    """Season = calendar year of the official game date."""
    return F.year(col_or(gamedate)).cast("int")


def win_flag(home_win: Column | str) -> Column:
    """Boolean result as 1/0, NULL staying NULL."""
    return col_or(home_win).cast("int")


# Spark also reads Java's type suffixes and hexadecimal floats as numbers; this pattern does not.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_number(text: Column | str) -> Column:
    """Text to double; text that is not a decimal number ('-.--', '-', '') gives NULL, never NaN."""
    trimmed = F.trim(col_or(text).cast("string"))
    value = trimmed.try_cast("double")
    # The pattern, which costs most, is matched once.
    return F.when(trimmed.rlike(DECIMAL_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number(text: Column | str) -> Column:
    """Text such as '3' or '3.0' to a long; anything that is not a whole number gives NULL."""
    number = F.trim(col_or(text).cast("string"))
    value = number.try_cast("long")
    # A number written as Spark writes it, as most are, needs no pattern.
    return F.when(value.cast("string") == number, value).when(
        number.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.coalesce(value, F.regexp_replace(number, r"\..*$", "").try_cast("long"))
    )


def utc_instant(text: Column | str) -> Column:
    """ISO-8601 text with a zone marker ('2025-07-06T23:05:00Z') to a timestamp."""
    return F.try_to_timestamp(col_or(text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def day_bucket(ts: Column | str) -> Column:
    """Whole UTC days since the epoch; non-decreasing in the timestamp."""
    return F.floor(F.unix_seconds(col_or(ts)) / F.lit(86400)).cast("long")


def week_bucket(ts: Column | str) -> Column:
    """Whole weeks since the epoch; non-decreasing in the timestamp."""
    return F.floor(F.unix_seconds(col_or(ts)) / F.lit(7 * 86400)).cast("long")


def half_even_class(probability: Column | str) -> Column:
    """0/1 class by rounding half to even: exactly 0.5 gives 0.0."""
    return F.bround(col_or(probability).cast("double"), 0)


def calibration_bin(probability: Column | str, n_bins: int) -> Column:
    """Zero-based equal-width bin; an edge value falls in the lower bin, 1.0 in the last.

    Counts the interior edges i / n_bins (i = 1..n_bins-1) strictly below p.
    """
    p = col_or(probability).cast("double")
    if n_bins < 2:
        return F.when(p.isNotNull(), F.lit(0))
    edges = F.sequence(F.lit(1), F.lit(n_bins - 1))
    below = F.filter(edges, lambda i: i.cast("double") / F.lit(float(n_bins)) < p)
    return F.when(p.isNotNull(), F.size(below)).cast("int")


def prorated_wins(prev_season: Column | str, wins: Column | str, win_pct: Column | str,
                  prorated_seasons=(2021,)) -> Column:
    """Previous-season wins, prorated to a full schedule for the listed seasons."""
    return F.when(
        col_or(prev_season).isin(*prorated_seasons), F.lit(float(FULL_SEASON_GAMES)) * col_or(win_pct)
    ).otherwise(col_or(wins).cast("double"))


def timestamp_literal(value: _dt.datetime | str) -> Column:
    """A UTC run time as a timestamp literal."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp")


def timestamp_ntz_literal(value: _dt.datetime | str) -> Column:
    """A UTC run time as a zoneless timestamp literal."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_datetime(value: _dt.datetime | str) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return value


def is_among(column: str, values: Collection) -> Column:
    """Whether the column's value is one of ``values``; NULL is among them if None is.

    Never NULL itself, also when ``values`` is empty or holds None alone.
    """
    known = [value for value in values if value is not None]
    return F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(F.col(column).isin(known))
