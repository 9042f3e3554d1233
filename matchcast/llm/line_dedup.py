"""Drop lines that repeat across documents, such as menus and notices.

A line stays in the first document that holds it.  The hashes of repeated lines
are dealt into shards, and each shard becomes a minimal perfect hash: a few bits
per line that give every line a place in compact arrays of fingerprints and
first documents.  Documents look their lines up in these arrays, so no line is
joined with anything and no text is shuffled while the arrays fit in memory.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from matchcast.llm.shared import SPACE_CHARS, saved, whole_text

SPACES = SPACE_CHARS.encode()
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Documents without an id count as one document that comes after all others.
NO_ID = (1 << 63) - 1
# Bytes that a repeated line takes in its shard: fingerprint, first document and its part of the bit arrays.
LINE_BYTES = 17


class LineIndex:
    """Minimal perfect hash over lines, with their fingerprints and first documents.

    On every level each line picks a slot of a bit array by its hash.  Lines that
    are alone in their slot set its bit and are done, the others go on to the next
    level.  The number of bits set before a line's own is its place.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], fingerprints: np.ndarray, first: np.ndarray):
        self.levels, self.fingerprints, self.first = levels, fingerprints, first

    @classmethod
    def build(cls, hashes: np.ndarray, fingerprints: np.ndarray, first: np.ndarray) -> LineIndex:
        """Index of distinct lines."""
        levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed, left = 0, np.arange(len(hashes))
        places = np.empty(len(hashes), np.int64)
        while len(left):
            size = 64 * math.ceil(len(left) / 48)
            slots = cls.slots(hashes[left], fingerprints[left], len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            before = placed + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            levels.append((bits, before))
            done = alone[slots]
            places[left[done]] = cls.rank(bits, before, slots[done])
            placed, left = placed + int(done.sum()), left[~done]
        order = np.argsort(places)
        return cls(levels, fingerprints[order], first[order])

    def packed(self) -> bytes:
        return pickle.dumps((self.levels, self.fingerprints, self.first))

    @classmethod
    def unpacked(cls, packed: bytes) -> LineIndex:
        return cls(*pickle.loads(packed))

    @staticmethod
    def slots(hashes: np.ndarray, fingerprints: np.ndarray, level: int, size: int) -> np.ndarray:
        both = hashes.view("u8") + np.uint64(level) * fingerprints.view("u8")
        both = (both ^ (both >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return ((both ^ (both >> np.uint64(33))) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def rank(bits: np.ndarray, before: np.ndarray, slots: np.ndarray) -> np.ndarray:
        lower = (np.uint64(1) << (slots & 63).astype("u8")) - np.uint64(1)
        return before[slots >> 6] + np.bitwise_count(bits[slots >> 6] & lower)

    def first_holders(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """First document of every line, or the highest number for lines that are not in the index."""
        found, left = np.full(len(hashes), NO_ID), np.arange(len(hashes))
        for level, (bits, before) in enumerate(self.levels):
            slots = self.slots(hashes[left], fingerprints[left], level, len(bits) * 64)
            hit = (bits[slots >> 6] >> (slots & 63).astype("u8")) & np.uint64(1) == 1
            places, lines = self.rank(bits, before, slots[hit]), left[hit]
            same = self.fingerprints[places] == fingerprints[lines]
            found[lines[same]] = self.first[places[same]]
            left = left[~hit]
        return found


def hashed_lines(text: bytes, least_length: int) -> tuple[list[bytes], list[int], bytes]:
    """Lines of a text, the numbers of those long enough to be dropped, and their 128-bit hashes."""
    lines, long_ones, hashes = text.split(b"\n"), [], []
    for i, key in enumerate(text.translate(TO_LOWER).split(b"\n")):
        if len(key) >= least_length:
            key = key.strip(SPACES)
            if len(key) >= least_length and (key.isascii() or len(key.decode()) >= least_length):
                long_ones.append(i)
                hashes.append(xxh3_128_digest(key))
    return lines, long_ones, b"".join(hashes)


def repeated_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """Hashes of the lines that two or more documents hold, with the smallest ``doc_id`` among these."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            parts = [hashed_lines(text, least_length)[2] for text in texts]
            hashes = np.frombuffer(b"".join(parts), "<i8").reshape(-1, 2)
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(part) // 16 for part in parts])
            yield pa.record_batch([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(ids)], ["hash", "fingerprint", "id"])

    lines = identified(docs).mapInArrow(holders, "hash long, fingerprint long, id long")
    held = lines.groupBy("hash", "fingerprint").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return held.where("first < last").drop("last")


def identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), whole_text().alias("text"))


def line_indexes(repeated: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its number and its index."""

    def build(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex.build(*(lines[name].to_numpy() for name in ("hash", "fingerprint", "first")))
        return pd.DataFrame({"shard": [key[0]], "index": [index.packed()]})

    dealt = repeated.withColumn("shard", F.pmod("hash", F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(build, "shard long, index binary")


class Lookup:
    """The indexes of some shards, shipped to every executor once."""

    def __init__(self, indexes: DataFrame, shards: int):
        self.shards = shards
        self.shared = indexes.sparkSession.sparkContext.broadcast({row["shard"]: row["index"] for row in indexes.collect()})

    def opened(self) -> Lookup:
        self.indexes = {shard: LineIndex.unpacked(index) for shard, index in self.shared.value.items()}
        return self

    def first_holders(self, hashes: np.ndarray) -> np.ndarray:
        found, shard_of = np.full(len(hashes), NO_ID), hashes[:, 0] % self.shards
        for shard, index in self.indexes.items():
            mine = np.flatnonzero(shard_of == shard)
            found[mine] = index.first_holders(np.ascontiguousarray(hashes[mine, 0]), np.ascontiguousarray(hashes[mine, 1]))
        return found


DEDUPED = "struct<text: string, n_lines: long, n_dropped: long>"


def without_lines(text: Column, doc_id: Column, lookup: Lookup, least_length: int) -> Column:
    """A text without the lines that an earlier document holds, and how many lines it had and lost."""

    @F.arrow_udf(DEDUPED)
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lookup.opened()
        for texts, ids in batches:
            split = [hashed_lines(text, least_length) for text in texts.cast(pa.binary()).to_pylist()]
            ends = np.cumsum([0, *(len(long_ones) for _, long_ones, _ in split)])
            hashes = np.frombuffer(b"".join(part for _, _, part in split), "<i8").reshape(-1, 2)
            drop = lookup.first_holders(hashes) < np.repeat(ids.to_numpy(zero_copy_only=False), np.diff(ends))
            yield remaining([(lines, np.array(long_ones, int)[drop[start:end]]) for (lines, long_ones, _), start, end in zip(split, ends, ends[1:])])

    return kept(text, doc_id)


def remaining(split: list[tuple[list[bytes], np.ndarray]]) -> pa.Array:
    """Texts put together again from their lines, without those of the given numbers."""
    texts = []
    for lines, dropped in split:
        gone = set(dropped.tolist())
        texts.append(b"\n".join([line for i, line in enumerate(lines) if i not in gone] if gone else lines))
    columns = [
        pa.array(texts, pa.binary()).cast(pa.string()),
        pa.array([len(lines) for lines, _ in split], pa.int64()), pa.array([len(dropped) for _, dropped in split], pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])


def without_listed_lines(text: Column, listed: Column, least_length: int) -> Column:
    """A text without the lines whose hashes are listed, and how many lines it had and lost."""

    @F.arrow_udf(DEDUPED)
    def kept(texts: pa.Array, listed: pa.Array) -> pa.Array:
        split = []
        for text, gone in zip(texts.cast(pa.binary()).to_pylist(), listed.to_pylist()):
            lines, long_ones, hashes = hashed_lines(text, least_length)
            gone = set(gone or ())
            split.append((lines, np.array([i for at, i in enumerate(long_ones) if hashes[16 * at : 16 * at + 16] in gone], int)))
        return remaining(split)

    return kept(text, listed)


def lines_to_drop(docs: DataFrame, lookup: Lookup, least_length: int) -> DataFrame:
    """The lines that documents lose by the shards of ``lookup``, as ``doc_id`` and 16-byte ``line`` hashes."""

    def lost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup.opened()
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column("lines").to_pylist()), "<i8").reshape(-1, 2)
            sizes = [len(lines) // 16 for lines in batch.column("lines").to_pylist()]
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), sizes)
            drop = lookup.first_holders(hashes) < ids
            lines = [line.tobytes() for line in hashes[drop]]
            yield pa.record_batch([pa.array(ids[drop], pa.int64()), pa.array(lines, pa.binary())], ["doc_id", "line"])

    return docs.mapInArrow(lost, "doc_id long, line binary")


def probes(docs: DataFrame, shards: int, shards_at_once: int, least_length: int) -> DataFrame:
    """The line hashes of every document by group of shards."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                hashes = np.frombuffer(hashed_lines(text, least_length)[2], "<i8").reshape(-1, 2)
                groups = hashes[:, 0] % shards // shards_at_once
                rows += [(doc_id, int(group), hashes[groups == group].tobytes()) for group in np.unique(groups)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "part", "lines"]).astype({"doc_id": "int64", "part": "int64"}),
                                             pa.schema({"doc_id": pa.int64(), "part": pa.int64(), "lines": pa.binary()}), preserve_index=False)

    return identified(docs).mapInArrow(split, "doc_id long, part long, lines binary")


def drop_repeated_lines(docs: DataFrame, least_length: int = 10, shard_lines: int = 1_000_000,
                        most_broadcast_bytes: int = 256 << 20) -> DataFrame:
    """Documents without the lines that an earlier document holds, with all their other columns.

    Lines are compared without the white space around them and with A-Z in
    lower case.  Those of fewer than ``least_length`` characters always stay.  Of
    the documents that hold a line, the one with the smallest ``doc_id`` keeps it.
    Documents that share an id count as one, and so do those without an id, which
    come last.  A NULL text is one empty line.  ``n_lines`` tells the lines before
    and ``n_dropped`` those gone.

    The index of all repeated lines goes to every executor if it is smaller than
    ``most_broadcast_bytes``.  A larger one is used part by part on the bare line
    hashes, and only then the texts are joined with what they lose.
    """
    repeated = saved(repeated_lines(docs, least_length), "repeated-lines")
    count = repeated.count()
    shards = max(1, math.ceil(count / shard_lines))
    indexes = line_indexes(repeated, shards)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    if count * LINE_BYTES <= most_broadcast_bytes:
        result = without_lines(whole_text(), doc_id, Lookup(indexes, shards), least_length)
        return with_result(docs, docs.select("*", result.alias("__kept")))
    at_once = max(1, most_broadcast_bytes // (shard_lines * LINE_BYTES))
    indexes, probed = saved(indexes, "line-indexes"), saved(probes(docs, shards, at_once, least_length), "line-probes")
    lost = None
    for part in range(math.ceil(shards / at_once)):
        lookup = Lookup(indexes.where(F.floor(F.col("shard") / at_once) == part), shards)
        found = saved(lines_to_drop(probed.where(F.col("part") == part), lookup, least_length), "dropped-lines")
        lookup.shared.destroy()
        lost = found if lost is None else lost.unionByName(found)
    lost = lost.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line").alias("__lost"))
    joined = docs.join(lost, doc_id == F.col("__id"), "left")
    return with_result(docs, joined.withColumn("__kept", without_listed_lines(whole_text(), F.col("__lost"), least_length)))


def with_result(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the new text, then the counts in place of any columns named like them."""
    columns = [F.col("__kept.text") if name == "text" else F.col(name) for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return kept.select(*columns, "__kept.n_lines", "__kept.n_dropped")
