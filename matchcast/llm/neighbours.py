"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every tree gives each vector a long hash string, one bit per random plane.
A sorted array of the strings is the tree: vectors with a common prefix lie
next to each other.  A search descends in all trees to the longest prefixes
that match the query, then ascends in all of them together, one bit at a
time, until enough candidates share a prefix.  Those are ranked by their
exact distance.

The vectors are dealt into blocks of bounded size, the queries into chunks.
Each task searches one block for one chunk, and the best of all blocks win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.shared import saved

HASH_BITS = 64
RESULT_SCHEMA = "query_id long, vec_id long, score double"


def hash_strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    """One 64-bit hash string per tree and vector; the first plane is the highest bit."""
    rng = np.random.default_rng(11)
    bits = np.uint64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.uint64)
    planes = (rng.standard_normal((vectors.shape[1], HASH_BITS)) for _ in range(trees))
    return np.array([((vectors @ plane > 0) * bits).sum(axis=1, dtype=np.uint64) for plane in planes])


class Forest:
    """Sorted arrays of hash strings over the vectors of one block."""

    def __init__(self, vectors: np.ndarray, trees: int):
        strings = hash_strings(vectors, trees)
        self.rows = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.rows, axis=1)
        self.trees = trees

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, ``enough`` or more rows that share the longest prefixes with it in any tree."""
        size = self.strings.shape[1]
        enough = min(enough, size)
        deepest = min(HASH_BITS, size.bit_length() + 2)
        for query in hash_strings(queries, self.trees).T:
            for depth in range(deepest, -1, -1):
                rest = np.uint64((1 << (HASH_BITS - depth)) - 1)
                first, last = query & ~rest, query | rest
                ranges = [
                    rows[np.searchsorted(strings, a) : np.searchsorted(strings, b, "right")]
                    for strings, rows, a, b in zip(self.strings, self.rows, first, last)
                ]
                if sum(map(len, ranges)) < enough:
                    continue
                found = np.zeros(size, dtype=bool)
                for rows in ranges:
                    found[rows] = True
                if found.sum() >= enough:
                    yield np.flatnonzero(found)
                    break


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows that can be compared.

    Vectors that are NULL or zero, or hold a NULL or non-finite component, are
    left out.  A repeated id counts once, with its smallest vector.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(table: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
            trees: int = 48, share: float = 0.45, block_rows: int = 16_384, chunk_rows: int = 2_048) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``is_query`` is a condition on ``vec_id``.  ``share`` is the part of a
    block whose distances are computed at least; it trades recall for time.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the
    smaller id.  Vectors are only compared with others of their length.
    """
    vectors = saved(usable_vectors(table, id_column, vector_column), "vectors")
    queries = vectors.where(is_query)
    blocks, chunks = -(-vectors.count() // block_rows) or 1, -(-queries.count() // chunk_rows) or 1
    keys = ["length", "block", "chunk"]

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        placed = rows.withColumn("length", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        return placed.withColumn(other, F.explode(F.expr(f"sequence(0L, {copies - 1}L)")))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            points, ids = np.stack(held["vector"].to_numpy()), held["vec_id"].to_numpy()
            wanted = np.stack(asked["vector"].to_numpy())
            found = Forest(points, trees).candidates(wanted, max(k + 1, int(share * len(ids))))
            for query_id, query, rows in zip(asked["vec_id"], wanted, found):
                rows = rows[ids[rows] != query_id]
                distance = np.sqrt(((points[rows] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], distance))[:k]
                out += zip([query_id] * len(best), ids[rows][best].tolist(), distance[best].tolist())
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    asked = dealt(queries, "chunk", chunks, "block", blocks).groupBy(*keys)
    held = dealt(vectors, "block", blocks, "chunk", chunks).groupBy(*keys)
    found = asked.cogroup(held).applyInPandas(search, RESULT_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
