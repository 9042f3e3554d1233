"""Unpivot a two-sided row (home and away) into one row per side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_sides(df: DataFrame, shared: Sequence[str | Column],
                  sides: Sequence[Mapping[str, Column]]) -> DataFrame:
    """One output row per input row and side, in a single scan.

    ``shared`` columns are repeated on every side row; each mapping in
    ``sides`` gives the side's columns (same names and types on every side).
    Built on ``inline(array(struct, ...))``, so the input is read once rather
    than once per side as a UNION would.
    """
    structs = [F.struct(*[c.alias(name) for name, c in side.items()]) for side in sides]
    return df.select(*shared, F.inline(F.array(*structs)))
