"""Rank all documents for a set of texts by the words that they share.

Documents are reduced to their occurrences of searched terms.  Each block of
documents is a grid of terms by documents, whose cells hold how much the term adds
to the document's score.  The grid is stored as a K2-treap: a quadtree of the cells
that are not empty, in which every node knows the highest value below it.

All terms of an item descend their rows together.  The sum of their highest values
bounds the score of every document in a range, so the ranges with the highest
bounds are opened first, and those below the scores already found never.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.shared import saved, whole_text

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are put in lower case.
TO_TERMS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
POSTINGS_SCHEMA = "doc_id long, n_terms long, terms binary, counts binary"
RANKED_SCHEMA = "item_id long, doc_id long, score long"
LENGTH_BASE, LENGTH_SHARE = 100, 50
# Stands for a missing document id, and comes after all others.
NO_ID = (1 << 63) - 1


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


class Treap:
    """K2-treap over the cells (row, column, value) of a grid; values are positive.

    Node 0 stands for empty quarters and node 1 is the root.  The children of a node
    follow each other, in the order top left, top right, bottom left, bottom right.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        places = interleaved(rows) << 1 | interleaved(columns)
        order = np.argsort(places)
        places, values = places[order], values[order]
        levels = [(np.zeros(len(places), np.uint8), values)]
        for _ in range(self.height):
            starts = np.flatnonzero(np.diff(places >> 2, prepend=-1))
            quarters = np.left_shift(1, places & 3).astype(np.uint8)
            values = np.maximum.reduceat(values, starts)
            levels.append((np.bitwise_or.reduceat(quarters, starts), values))
            places = places[starts] >> 2
        levels.append((np.zeros(1, np.uint8), np.zeros(1, np.int64)))
        self.quarters, self.highest = (np.concatenate(part) for part in zip(*reversed(levels)))
        children = np.bitwise_count(self.quarters).astype(np.int64)
        self.first_child = (2 + np.cumsum(children) - children).astype(np.int32)

    def child(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """Nodes of one quarter of each node, 0 where it is empty."""
        held = self.quarters[nodes]
        before = np.bitwise_count(held & ((1 << quarter) - 1).astype(np.uint8))
        return np.where(held >> quarter & 1, self.first_child[nodes] + before, 0)

    def best_columns(self, rows: np.ndarray, k: int, width: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` highest positive sums over the given rows, and these sums.

        Columns that tie with the last one are all returned.  Up to ``width``
        ranges of columns are opened at a time.
        """
        rows = rows[rows >> self.height == 0]
        columns, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        order, root = count(), np.ones((1, len(rows)), np.int64)
        agenda = [(0, next(order), self.height, np.zeros(1, np.int64), root, np.full(1, 1 << 62))]
        while agenda:
            _, _, level, starts, nodes, bounds = heapq.heappop(agenda)
            open_ = bounds >= least
            if not open_.any():
                continue
            starts, nodes = starts[open_], nodes[open_]
            down = (rows >> (level - 1) & 1) << 1
            nodes = np.concatenate([self.child(nodes, down), self.child(nodes, down | 1)])
            starts = np.concatenate([starts << 1, starts << 1 | 1])
            bounds = self.highest[nodes].sum(axis=1)
            ranked = np.flatnonzero(bounds >= least)
            ranked = ranked[np.argsort(-bounds[ranked], kind="stable")]
            if level > 1:
                for at in range(0, len(ranked), width):
                    part = ranked[at : at + width]
                    heapq.heappush(agenda, (-int(bounds[part[0]]), next(order), level - 1, starts[part], nodes[part], bounds[part]))
                continue
            columns, scores = np.concatenate([columns, starts[ranked]]), np.concatenate([scores, bounds[ranked]])
            if len(scores) > k:
                least = int(np.partition(scores, len(scores) - k)[len(scores) - k])
                columns, scores = columns[scores >= least], scores[scores >= least]
        return columns, scores


def interleaved(numbers: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 with a zero bit before each of their bits."""
    spread = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread = (spread | spread << shift) & mask
    return spread


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with at least one term: their length, and the searched terms in them with their counts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                terms = terms_of(text)
                if terms:
                    held = Counter(terms)
                    known = [(vocabulary[term], held[term]) for term in held.keys() & vocabulary.keys()]
                    numbers, counts = np.array(known, np.int32).reshape(-1, 2).T
                    rows.append((doc_id, len(terms), numbers.tobytes(), counts.tobytes()))
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)], ["doc_id", "n_terms", "terms", "counts"])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(doc_id.alias("doc_id"), whole_text().alias("text")).mapInArrow(found, POSTINGS_SCHEMA)


def holders(found: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each searched term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "documents"])

    total = np.zeros(n_terms, np.int64)
    for row in found.select("terms").mapInArrow(counted, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        total[row[0]] = row[1]
    return total


def search_block(docs: list[tuple[int, int, bytes, bytes]], items: dict[int, np.ndarray], weights: np.ndarray,
                 n_docs: int, all_terms: int, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The best documents of one block for each item, as item, ids and scores."""
    ids, lengths = (np.array([doc[i] for doc in docs], np.int64) for i in (0, 1))
    terms, counts = (np.frombuffer(b"".join([doc[i] for doc in docs]), np.int32).astype(np.int64) for i in (2, 3))
    columns = np.repeat(np.arange(len(docs)), [len(doc[2]) // 4 for doc in docs])
    length_factor = LENGTH_BASE - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // all_terms
    values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length_factor[columns]))
    positive = values > 0
    if positive.any():
        treap = Treap(terms[positive], columns[positive], values[positive])
        for item, rows in items.items():
            best, scores = treap.best_columns(rows, k)
            order = np.lexsort((ids[best], -scores))[:k]
            yield item, ids[best[order]], scores[order]


def search(docs: DataFrame, items: DataFrame, k: int = 50, block_postings: int = 1_000_000,
           most_item_bytes: int = 32 << 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``.  Rows with the same id, or with none, are one
    item with the terms of all.  Each term of an item counts once, rare terms more than
    common ones and those of short documents more than those of long ones.  All scores
    are whole numbers.  Equal scores go by ``doc_id``, missing ids last; repeated
    documents are ranked one by one.  NULL and empty texts match nothing, and an item
    that matches nothing has no rows.

    Items are searched together as long as their texts take less than
    ``most_item_bytes``; more of them take more passes over the documents.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), whole_text().alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(size / most_item_bytes)
    ranked = docs.sparkSession.createDataFrame([], RANKED_SCHEMA)
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        ranked = ranked.unionByName(search_items(docs, part, k, block_postings))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = ranked.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_items(docs: DataFrame, items: DataFrame, k: int, block_postings: int) -> DataFrame:
    """Candidates for the best documents of a few items: the best of every block of documents."""
    vocabulary: dict[bytes, int] = {}
    rows_of: defaultdict[int | None, set[int]] = defaultdict(set)
    for row in items.collect():
        rows_of[row["item_id"]].update(vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(row["text"].encode()))
    found = saved(postings(docs, vocabulary), "search-postings")
    n_docs, all_terms, total = found.agg(F.count("*"), F.sum("n_terms"), F.sum(F.octet_length("terms") / 4)).first()
    held = holders(found, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    rows = {item: np.array(sorted(terms), np.int64) for item, terms in rows_of.items() if terms}

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched() -> Iterator[pa.RecordBatch]:
            for item, ids, scores in search_block(block, rows, weights, n_docs, all_terms, k):
                columns = [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)]
                yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

        block, size = [], 0
        for batch in batches:
            for doc in zip(*(column.to_pylist() for column in batch.columns)):
                block.append(doc)
                size += len(doc[2]) // 4
                if size >= block_postings:
                    yield from searched()
                    block, size = [], 0
        if block:
            yield from searched()

    blocks = max(1, math.ceil((total or 0) / block_postings))
    return found.repartition(blocks).mapInArrow(best, RANKED_SCHEMA)
