"""Running totals over strictly earlier rows, split so a hot key cannot stall a task.

A plain ``Window.partitionBy(key).orderBy(t).rowsBetween(unboundedPreceding, -1)``
puts every row of a key into one task.  That is cheapest for ordinary keys: one
shuffle, one sort.  One team or one placeholder key (an unannounced starter) can
hold a large share of all rows, though, so the keys are first counted in hashed
groups, and those of crowded groups are totalled in two levels:

1. rows are shuffled by ``(key, chunk)``, where ``chunk`` is a coarse value
   that never decreases along the order (for games: the week of the start
   time); a window inside each chunk gives the totals of earlier rows of the
   same chunk;
2. the same rows are aggregated per ``(key, chunk)``, and a window over this
   small per-chunk table gives the totals of all earlier chunks; it is joined
   back on ``(key, chunk)``.

A crowded key's rows are thereby spread over as many tasks as it has chunks, while
the per-chunk table has at most one row per crowded key and week.  Totals skip NULL
values and are NULL when no earlier row has a value, as SQL window sums are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "__rt_"
# Keys are counted in this many hashed groups, so the count needs little memory whatever the number of keys.
KEY_GROUPS = 1 << 16
# Rows of a group from which on its keys are split over several tasks; one task sorts this many in seconds.
CROWDED_ROWS = 200_000


def _fill_value(data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(data_type, T.TimestampType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp")
    return F.lit(0).cast(data_type)


def _key_group(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))


def crowded_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Hashed groups of keys that hold more than ``CROWDED_ROWS`` rows; every key with that many is in one."""
    sizes = df.groupBy(_key_group(keys).alias("group")).agg(F.count(F.lit(1)).alias("rows"))
    return [row["group"] for row in sizes.where(F.col("rows") > CROWDED_ROWS).collect()]


def prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    measures: Mapping[str, Column],
    row_count: str | None = None,
    dedupe: bool = False,
    ties: str = "exclude",
    restarting: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Add, for every row, totals of ``measures`` over earlier rows of its key.

    ``keys`` may contain NULLs; NULL is one group, as in a window partition.
    ``order`` must order the rows of a key totally (ties give arbitrary
    results, as in SQL).  ``chunk`` must never decrease along ``order`` within
    a key.  Each measure's total is named by its key in ``measures``;
    ``row_count``, when given, names the count of earlier rows (0 for the
    first).  ``restarting`` gives further measures, whose totals start anew with
    each value of the column they are listed under.  With ``dedupe`` exact repeated input rows are dropped first, in
    the same shuffle.

    ``ties`` says what "earlier" means for rows equal in every ``order``
    column: with ``"exclude"`` (the default) they never count each other, so
    the result does not depend on the physical row order; with ``"rows"``
    they are counted one after another in an arbitrary order, as in a
    ``ROWS`` frame (used where a dense running count is wanted).
    """
    if ties not in ("exclude", "rows"):
        raise ValueError(f"ties must be 'exclude' or 'rows', not {ties!r}")
    schema = {f.name: f.dataType for f in df.schema.fields}
    original = list(df.columns)
    crowded = crowded_groups(df, keys)
    derived: dict[str, Column] = {}

    def joinable(name: str) -> list[str]:
        """Columns that are equal where ``name`` is equal or NULL on both sides."""
        filled, missing = f"{_PREFIX}k_{name}", f"{_PREFIX}n_{name}"
        derived[filled] = F.coalesce(F.col(name), _fill_value(schema[name]))
        derived[missing] = F.col(name).isNull()
        return [filled, missing]

    part, chunk_col = list(keys), f"{_PREFIX}chunk"
    if crowded:
        part = [c for k in keys for c in joinable(k)] + [chunk_col]
        derived[chunk_col] = F.when(_key_group(keys).isin(crowded), chunk).otherwise(F.lit(0).cast("long"))

    # Only the original columns are shuffled; the others are derived from them on arrival.
    x = df.repartition(*[derived.get(c, F.col(c)) for c in part])
    if dedupe:
        # The grouping keys include the shuffle keys: no second shuffle.
        x = x.dropDuplicates()

    levels = [([], measures)]
    for restart, sums in (restarting or {}).items():
        levels.append((joinable(restart) if crowded else [restart], sums))
    given = x = x.withColumns(derived)
    out: dict[str, Column] = {}
    for level, (again, sums) in enumerate(levels):
        x = _with_totals(x, given if crowded else None, part, again, order, sums, f"{_PREFIX}{level}_", ties)
        for j, name in enumerate(sums):
            out[name] = F.col(f"{_PREFIX}{level}_t{j}")
    if row_count:
        out[row_count] = F.col(f"{_PREFIX}0_rows").cast("long")
    kept = [c for c in original if c not in out]
    return x.select(*kept, *[v.alias(k) for k, v in out.items()])


def _with_totals(x: DataFrame, chunked: DataFrame | None, part: list[str], again: list[str], order: Sequence[str],
                 measures: Mapping[str, Column], prefix: str, ties: str) -> DataFrame:
    """Add the totals ``<prefix>t<j>`` of earlier rows and their number ``<prefix>rows``.

    ``part`` are the columns by which the rows are shuffled; totals start anew with each value of
    ``again``.  If keys are split over chunks, the last column of ``part`` is the chunk and ``chunked``
    holds the same rows, from which the chunks are summed.
    """
    group = [*part, *again]
    totals, rows, row = {f"{prefix}t{j}": m for j, m in enumerate(measures.values())}, f"{prefix}rows", f"{prefix}row"
    ordered = Window.partitionBy(*group).orderBy(*order)
    before_row = ordered.rowsBetween(Window.unboundedPreceding, -1)
    sums = {name: F.sum(m).over(before_row) for name, m in totals.items()}
    row_number = F.row_number().over(ordered)
    if ties == "rows":
        x = x.withColumns({**sums, rows: row_number - 1})
    else:
        # The first of several equal rows has counted none of the others, so all of them take its totals.
        # A total that is NULL there is NULL in all rows before it, too.
        x = x.withColumns({**sums, rows: F.rank().over(ordered) - 1, row: row_number})
        is_first = F.col(row) == F.col(rows) + 1
        upto_row = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        x = x.withColumns({c: F.last(F.when(is_first, F.col(c)), ignorenulls=True).over(upto_row) for c in sums}).drop(row)
    if chunked is None:
        return x

    chunk, keys = part[-1], [*part[:-1], *again]
    per_chunk = chunked.groupBy(*group).agg(F.count(F.lit(1)).alias(rows), *[F.sum(m).alias(name) for name, m in totals.items()])
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    earlier = {name: f"{name}_before" for name in [rows, *totals]}
    offsets = per_chunk.select(*group, *[F.sum(name).over(before).alias(total) for name, total in earlier.items()])
    x = x.join(offsets.where(F.col(earlier[rows]).isNotNull()), on=group, how="left")
    return x.withColumns(
        {name: F.coalesce(F.col(name) + F.col(total), F.col(name), F.col(total)) for name, total in earlier.items()}
    ).drop(*earlier.values())
