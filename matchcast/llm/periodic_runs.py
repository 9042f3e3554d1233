"""Find stretches of text that repeat one word sequence over and over.

A run is a stretch in which words one period apart are equal.  Periods are
searched by octaves.  In the octave from Q to 2Q, boundaries stand every Q words,
so every run of four periods has one in its first period.  There, the words up to
the next equal words one period later are compared: the values of the Z-function
at the boundary, forwards and backwards, are the ends of the run.

Long texts are cut into overlapping tiles for each octave, which other tasks
solve.  A tile reports where words equal those one period later.  These intervals
are brought together by document and period, and those that touch are one run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.shared import whole_text

LEAST_PERIODS, LEAST_LENGTH = 4, 6
FOUND_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
TILE_SCHEMA = pa.schema({
    "doc_id": pa.int64(), "text_hash": pa.int64(), "start": pa.int64(), "first_period": pa.int64(),
    "last_period": pa.int64(), "words": pa.binary(),
})


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Words as numbers, equal ones for equal words."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def agreement(ahead: np.ndarray, behind: np.ndarray) -> int:
    """Number of equal items from the start of both arrays on."""
    at, step, most = 0, 64, min(len(ahead), len(behind))
    while at < most:
        end = min(at + step, most)
        differing = ahead[at:end] != behind[at:end]
        if differing.any():
            return at + int(differing.argmax())
        at, step = end, 2 * step
    return most


def equal_stretches(words: np.ndarray, first_period: int, last_period: int) -> list[tuple[int, int, int]]:
    """Intervals in which words equal those one period later, as (period, start, end).

    All octaves from ``first_period``, a power of two, up to ``last_period`` are
    searched.  Every run of four periods that fits in ``words`` is found, and so
    is the part of a longer one.  An interval may also belong to a multiple of its
    period, or be too short for a run.
    """
    found, block, octave = [], 2, 1
    hashes = words.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    hashes = mixed(hashes[:-1], hashes[1:])  # of all blocks of two words
    while octave <= last_period and len(hashes) > octave:
        if octave >= first_period:
            later = np.concatenate([hashes[octave:], np.zeros(-len(hashes) % octave, "u8")]).reshape(-1, octave)
            equal = later == hashes[: len(later) * octave : octave, None]
            at = np.flatnonzero(equal.any(axis=1))
            known: dict[int, int] = {}
            for boundary, period in zip((at * octave).tolist(), (octave + equal[at].argmax(axis=1)).tolist()):
                if boundary < known.get(period, 0) or period > last_period:
                    continue
                end = boundary + agreement(words[boundary:], words[boundary + period :])
                start = boundary - agreement(words[:boundary][::-1], words[: boundary + period][::-1])
                known[period] = end
                if end > start:
                    found.append((period, start, end))
        if len(hashes) <= block:
            break
        hashes = mixed(hashes[:-block], hashes[block:])
        block, octave = 2 * block, 2 * octave
    return found


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring blocks taken together."""
    both = left * np.uint64(0xBF58476D1CE4E5B9) + (right ^ (right >> np.uint64(29)))
    return both ^ (both >> np.uint64(32))


def runs_of(stretches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period) by start and period, from whole intervals of equal words."""
    shortest: dict[tuple[int, int], int] = {}
    for period, start, end in stretches:
        length = end - start + period
        if length >= max(LEAST_LENGTH, LEAST_PERIODS * period):
            shortest[start, length] = min(period, shortest.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in shortest.items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """Words joined by spaces, with only the first period of every run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def as_batch(doc_ids: pa.Array, rows: list[tuple[list[tuple[int, int, int]], bytes]]) -> pa.RecordBatch:
    ends = np.cumsum([0, *(len(runs) for runs, _ in rows)]).astype(np.int32)
    flat = np.array([run for runs, _ in rows for run in runs], np.int64).reshape(-1, 3)
    runs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
    texts = pa.array([text for _, text in rows], pa.binary()).cast(pa.string())
    return pa.record_batch([doc_ids, pa.ListArray.from_arrays(ends, runs), texts], ["doc_id", "runs", "collapsed"])


def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and collapsed texts of documents; ``stretches`` found in tiles are taken as they are."""
    for batch in batches:
        rows = []
        tiled = batch.column("stretches").to_pylist() if "stretches" in batch.schema.names else None
        for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            words = text.split()
            if tiled is None:
                stretches = equal_stretches(word_numbers(words), 1, len(words) // LEAST_PERIODS)
            else:
                stretches = [(part["period"], part["start"], part["end"]) for part in tiled[i] or ()]
            runs = runs_of(stretches)
            rows.append((runs, collapsed(words, runs)))
        yield as_batch(batch.column("doc_id"), rows)


def tile_plan(n_words: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of a text as (first word, end, first period, last period).

    Small periods share their tiles.  Neighbours overlap by four of the longest
    period searched, so what one tile cannot tell for a run, the next one can.
    """
    first, last = 1, max(1, tile_words // 16) - 1
    while first <= n_words // LEAST_PERIODS:
        overlap = LEAST_PERIODS * (last + 1)
        step = max(tile_words, 2 * overlap)
        for start in range(0, max(1, n_words - overlap), step):
            yield start, min(n_words, start + step + overlap), first, last
        first, last = last + 1, 2 * last + 1


def found_in_tiles(long_texts: DataFrame, tile_words: int) -> DataFrame:
    """Intervals of equal words of each text, by ``doc_id`` and ``text_hash``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = word_numbers(text.encode().split())
                for start, end, first, last in tile_plan(len(words), tile_words):
                    row = (doc_id, text_hash, start, first, last, words[start:end].tobytes())
                    yield pa.record_batch([[value] for value in row], TILE_SCHEMA)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, text_hash, period, start + at, end + at)
                for doc_id, text_hash, at, first, last, words in zip(*(column.to_pylist() for column in batch.columns))
                for period, start, end in equal_stretches(np.frombuffer(words, np.int32), first, last)
            ]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], ["doc_id", "text_hash", "period", "start", "end"])

    tiles = long_texts.mapInArrow(cut, "doc_id long, text_hash long, start long, first_period long, last_period long, words binary")
    tiles = tiles.repartition("doc_id", "text_hash", "first_period", "start")
    parts = tiles.mapInArrow(solve, "doc_id long, text_hash long, period long, start long, end long")
    one = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "end")
    before = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("begins", F.when(F.col("start") <= before, 0).otherwise(1))
    parts = parts.withColumn("stretch", F.sum("begins").over(one.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy("doc_id", "text_hash", "period", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("period", "start", "end")).alias("stretches"))


def find_runs(docs: DataFrame, longest_whole: int = 65_536, tile_words: int = 8192) -> DataFrame:
    """Runs of every text and the text without their repetitions: ``doc_id``, ``runs`` and ``collapsed``.

    A run has at least four periods and six words, and no neighbouring word goes on
    with its period.  ``runs`` holds start (a word number), length and period, sorted
    by start and period.  ``collapsed`` holds the words outside of runs and the first
    period of each run, joined by single spaces.  NULL, empty and blank texts have no
    runs and collapse to the empty text.  Repeated rows and missing ids stay as they are.

    Texts of up to ``longest_whole`` bytes are solved where they are read.  Longer
    ones are cut into tiles.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    is_long = F.octet_length("text") > longest_whole
    whole = texts.where(~is_long).mapInArrow(solved, FOUND_SCHEMA)
    long_texts = texts.where(is_long).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = found_in_tiles(long_texts, tile_words).withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    joined = long_texts.join(found, same, "left").select("doc_id", "text", "stretches")
    return whole.unionByName(joined.mapInArrow(solved, FOUND_SCHEMA))
