"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

The global n-gram order is cut into fragments.  Every fragment sees its part
of all documents, drops n-grams that only one text has and tells how common
the others are.  A text that keeps too few n-grams has no similar text.  Of
the others, two similar ones share one of their first few n-grams, rarest
first; following these connects all candidates into clusters.  Inside a
cluster overlaps are counted fragment by fragment and summed per pair.

Clusters are compared in blocks of bounded size.  A task returns for each
text one link to a connected one, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.shared import saved, whole_text

CHUNK_BYTES = 1 << 20
NGRAM_BITS = 48
COMMON_MOST = (1 << 15) - 1


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word of the texts, and the number of words of each text.

    Letters A-Z are lower-cased; words are runs of anything but ASCII white
    space.  Each byte is weighted by a power of an odd number, so that the
    difference of two running sums gives a word's hash without a loop.
    """
    chars = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    codes[65:91] = codes[97:123]
    space = np.isin(chars, np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8))
    edge = np.diff(space.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    ends = ends[-len(starts):] if len(starts) else ends[:0]
    odd = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        powers = np.full(len(chars), odd, dtype=np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(codes[chars] * powers)])
        inverse = np.full(len(chars), pow(odd, -1, 1 << 64), dtype=np.uint64)
        inverse[0] = 1
        hashes = mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(inverse)[starts])
    limits = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    return hashes, counts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    words, counts = word_hashes(texts)
    with np.errstate(over="ignore"):
        factors = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
        windows = max(0, len(words) - n + 1)
        grams = np.zeros(windows, dtype=np.uint64)
        for i in range(n):
            grams += words[i : i + windows] * factors[i]
        grams = mixed(grams)
        out, at = [], 0
        for count in counts.tolist():
            if count >= n:
                out.append(np.unique(grams[at : at + count - n + 1]))
            elif count:
                out.append(mixed((words[at : at + count] * factors[:count]).sum(keepdims=True) + np.uint64(count)))
            else:
                out.append(np.zeros(0, dtype=np.uint64))
            at += count
    return out


def in_chunks(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and n-gram set of every text, a bounded number of bytes at a time."""
    texts = batch.column("text").cast(pa.binary())
    first, chunk, size = 0, [], 0
    for i in range(len(texts)):
        chunk.append(texts[i].as_py())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES or i + 1 == len(texts):
            yield from enumerate(ngram_sets(chunk, n), first)
            first, chunk, size = i + 1, [], 0


def set_name(grams: np.ndarray) -> int:
    """A 64-bit name of an n-gram set, equal for equal sets."""
    import xxhash

    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def document_sets(docs: DataFrame, n: int) -> DataFrame:
    """Per document: ``n_shingles`` and ``set_id``, the name of its n-gram set (NULL if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_name(s) if len(s) else None) for _, s in in_chunks(batch, n)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return columns.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


PACKED_SCHEMA = "part int, sets binary, sizes binary, counts binary, grams binary"


def packed(part: np.ndarray, names: np.ndarray, sizes: np.ndarray, owner: np.ndarray, grams: np.ndarray) -> pa.Table:
    """N-grams of many sets as one row per part, in the layout of ``PACKED_SCHEMA``.

    A row lists its sets, their sizes, how many n-grams each has in the part,
    and those n-grams.  ``owner`` points from an n-gram to its set.
    """
    order = np.lexsort((owner, part))
    part, owner, grams = part[order], owner[order], grams[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
    columns: dict[str, list] = {name: [] for name in ("part", "sets", "sizes", "counts", "grams")}
    for a, b in zip(cuts, cuts[1:]):
        own, counts = np.unique(owner[a:b], return_counts=True)
        columns["part"].append(int(part[a]))
        columns["sets"].append(names[own].astype("<i8").tobytes())
        columns["sizes"].append(sizes[own].astype("<i4").tobytes())
        columns["counts"].append(counts.astype("<i4").tobytes())
        columns["grams"].append(grams[a:b].tobytes())
    return pa.table(columns, pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in list(columns)[1:])]))


def unpacked(table: pa.Table, gram_type: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names and sizes of the sets of packed rows, the owner of each n-gram, and the n-grams."""
    names, sizes, counts, grams = (
        np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)
        for column, kind in (("sets", "<i8"), ("sizes", "<i4"), ("counts", "<i4"), ("grams", gram_type))
    )
    return names, sizes, np.repeat(np.arange(len(counts)), counts), grams


def fragment_postings(docs: DataFrame, n: int, fragments: int) -> DataFrame:
    """N-grams of all texts by fragment of the global order, as 48-bit numbers in six bytes."""

    def fragment_rows(sets: dict[int, np.ndarray]) -> list[pa.RecordBatch]:
        grams = np.concatenate(list(sets.values()))
        sizes = np.array([len(s) for s in sets.values()])
        part = (grams >> np.uint64(NGRAM_BITS)).astype(np.int64) * fragments >> 64 - NGRAM_BITS
        six_bytes = np.ascontiguousarray(grams.view("<u2").reshape(-1, 4)[:, :3]).view("V6").ravel()
        names = np.array(list(sets), dtype=np.int64)
        return packed(part, names, sizes, np.repeat(np.arange(len(names)), sizes), six_bytes).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, held = {}, 0
            for _, grams in in_chunks(batch, n):
                if len(grams):
                    sets[set_name(grams)] = grams
                    held += len(grams)
                if held >= CHUNK_BYTES:
                    yield from fragment_rows(sets)
                    sets, held = {}, 0
            if sets:
                yield from fragment_rows(sets)

    return docs.select(whole_text().alias("text")).mapInArrow(run, PACKED_SCHEMA)


def shared_ngrams(postings: DataFrame, parts: int) -> DataFrame:
    """N-grams that at least two sets have, as sortable keys, dealt into parts by set.

    A key holds the number of sets with the n-gram above its 48 bits, so
    ascending keys are the global order, rarest first.
    """

    def run(table: pa.Table) -> pa.Table:
        names, sizes, owner, six_bytes = unpacked(table, "V6")
        grams = np.zeros((len(six_bytes), 4), dtype="<u2")
        grams[:, :3] = six_bytes.view("<u2").reshape(-1, 3)
        grams = grams.view("<u8").ravel()
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        same = grams[1:] == grams[:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        grams, owner = grams[several], owner[several]
        # A text that several tasks met is listed once.
        order = np.lexsort((names[owner], grams))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (names[owner][1:] != names[owner][:-1])
        grams, owner = grams[new], owner[new]
        _, group, frequency = np.unique(grams, return_inverse=True, return_counts=True)
        frequency = frequency[group]
        grams, owner, frequency = grams[frequency > 1], owner[frequency > 1], frequency[frequency > 1]
        keys = (np.minimum(frequency, COMMON_MOST).astype(np.int64) << NGRAM_BITS) | grams.astype(np.int64)
        return packed(names[owner] % parts, names, sizes, owner, keys)

    return postings.groupBy("part").applyInArrow(run, PACKED_SCHEMA)


def candidate_sets(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough n-grams with others to be similar to one of them.

    ``keys`` holds all shared n-grams in the global order.  A similar set has
    at least one of the first ``prefix`` of them.
    """

    def run(table: pa.Table) -> pa.Table:
        names, sizes, owner, keys = unpacked(table, "<i8")
        order = np.lexsort((keys, names[owner]))
        keys, owner = keys[order], owner[order]
        ids, first, counts = np.unique(names[owner], return_index=True, return_counts=True)
        size = sizes[owner[first]].astype(np.int64)
        needed = -(-size * percent // 100)
        near = counts >= needed
        kept = keys[np.repeat(near, counts)]
        return pa.table(
            {
                "set_id": pa.array(ids[near]),
                "n": pa.array(size[near]),
                "prefix": pa.array((counts - needed + 1)[near].astype(np.int32)),
                "keys": pa.ListArray.from_arrays(np.cumsum([0, *counts[near]]).astype(np.int32), pa.array(kept, pa.int64())),
            }
        )

    return shared.groupBy("part").applyInArrow(run, "set_id long, n long, prefix int, keys array<long>")


def count_overlaps(owner: np.ndarray, keys: np.ndarray, sets: int, fragments: int = 8) -> np.ndarray:
    """Overlap of every two different sets, summed over fragments of the n-gram order."""
    overlap = np.zeros((sets, sets), dtype=np.int32)
    fragment = (keys & ((1 << NGRAM_BITS) - 1)) * fragments >> NGRAM_BITS
    for part in range(fragments):
        own, key = owner[fragment == part], keys[fragment == part]
        _, gram, frequency = np.unique(key, return_inverse=True, return_counts=True)
        # N-grams of many sets are columns of a matrix; its product with itself counts them.
        many = np.flatnonzero(frequency > 16)
        for first in range(0, len(many), 4096):
            column = np.full(len(frequency), -1)
            column[many[first : first + 4096]] = np.arange(len(many[first : first + 4096]))
            inside = column[gram] >= 0
            has = np.zeros((sets, column.max() + 1), dtype=np.float32)
            has[own[inside], column[gram[inside]]] = 1
            overlap += (has @ has.T).astype(np.int32)
        # The others are sorted, and each is paired with the next equal one, the one after it, and so on.
        few = frequency[gram] <= 16
        own, gram = own[few], gram[few]
        order = np.argsort(gram, kind="stable")
        own, gram = own[order], gram[order]
        for shift in range(1, 16):
            at = np.flatnonzero(gram[shift:] == gram[:-shift])
            np.add.at(overlap, (own[at], own[at + shift]), 1)
            np.add.at(overlap, (own[at + shift], own[at]), 1)
    return overlap


def similar_sets(clustered: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each cluster.

    Small clusters share a task.  A large one is cut into blocks, and every
    two blocks meet in a task.
    """

    def run(table: pa.Table) -> pa.Table:
        names, sizes = table.column("set_id").to_numpy(), table.column("n").to_numpy()
        lists = table.column("keys").combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        overlap = count_overlaps(np.repeat(np.arange(len(names)), lengths), lists.flatten().to_numpy(), len(names))
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(names)), None
        while before is None or (label != before).any():
            before = label
            label = np.array([label[row].min() for row in linked])
            label = label[label]
        moved = label != np.arange(len(names))
        return pa.table({"a": names[moved], "b": names[label[moved]]})

    sizes = clustered.groupBy("component").agg(F.count("*").alias("size"))
    tasks = max(1, -(-clustered.count() // block_sets))
    blocks = F.ceil(F.col("size") / block_sets).cast("int")
    placed = clustered.join(sizes, "component").select(
        "set_id", "n", "keys", blocks.alias("blocks"),
        F.when(blocks > 1, F.col("component")).otherwise(F.pmod("component", F.lit(tasks))).alias("task"),
        F.pmod(F.xxhash64("set_id"), blocks).cast("int").alias("own"),
    )
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "task", (F.col("blocks") > 1).alias("large"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "set_id", "n", "keys",
    )
    return placed.groupBy("task", "large", "i", "j").applyInArrow(run, "a long, b long")


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components that ``links`` (a, b) connect.

    In each step every component takes the smallest label next to it, until
    no link runs between different components.  Labels are hashes, so chains
    shrink by a constant factor per step.
    """
    end_a = labels.select(F.col("set_id").alias("a"), F.col("component").alias("x"))
    end_b = labels.select(F.col("set_id").alias("b"), F.col("component").alias("y"))
    edges = saved(links.join(end_a, "a").join(end_b, "b").where("x <> y").select("x", "y").distinct(), "links")
    while not edges.isEmpty():
        both = edges.union(edges.select("y", "x"))
        step = saved(both.groupBy("x").agg(F.least("x", F.min("y")).alias("to")), "component-step")
        labels = saved(
            labels.join(step.withColumnRenamed("x", "component"), "component", "left").select(
                "set_id", F.coalesce("to", "component").alias("component")
            ),
            "components",
        )
        edges = saved(
            edges.join(step, "x").select("y", F.col("to").alias("x2"))
            .join(step.select(F.col("x").alias("y"), "to"), "y").select(F.col("x2").alias("x"), F.col("to").alias("y"))
            .where("x <> y").distinct(),
            "links",
        )
    return labels


def linked_sets(docs: DataFrame, n: int, percent: int, fragments: int, block_sets: int) -> DataFrame:
    """Component label of every n-gram set that may have a link to another set."""
    shared = shared_ngrams(fragment_postings(docs, n, fragments), fragments)
    near = saved(candidate_sets(shared, percent), "candidate-sets")
    first_keys = near.select("set_id", F.explode(F.slice("keys", F.lit(1), F.col("prefix"))).alias("key"))
    smallest = first_keys.groupBy("key").agg(F.min("set_id").alias("b"))
    together = first_keys.join(smallest, "key").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
    alone = near.select("set_id", F.col("set_id").alias("component"))
    clusters = merge_components(alone, together)
    links = similar_sets(near.join(clusters, "set_id"), percent, block_sets)
    return merge_components(alone, links)


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 75, fragment_bytes: int = 32 << 20,
                          block_sets: int = 1024) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    document id reachable over links.  A text with fewer than ``n`` words is
    one n-gram; NULL, empty and blank texts have none and link to nothing.
    Repeated rows are repeated in the result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(1, -(-size // fragment_bytes))
    sets = saved(document_sets(docs, n), "ngram-sets")
    labels = linked_sets(docs, n, percent, fragments, block_sets)
    firsts = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(firsts.join(smallest, "component").select("set_id", "component_id"), "ngram-components")
    # Empty texts get a key of their own each, so that they do not meet in one task.
    key = F.coalesce("set_id", F.xxhash64("doc_id"))
    joined = sets.withColumn("key", key).join(named.withColumnRenamed("set_id", "key"), "key", "left")
    component = F.when(F.col("set_id").isNotNull(), F.col("component_id"))
    return joined.select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Keep one document of every group of near duplicates, with all its columns.

    Rows are told apart by id and text, so rows without an id or with an id
    that other texts have too are not lost.  Of rows that repeat both, one
    stays.  Documents without words stay.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), n, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    # Repeated rows are combined before the shuffle, and the join needs no other one.
    rows = docs.select(row.alias("row"), F.struct("*").alias("document")).dropDuplicates(["row"])
    return rows.join(kept, "row", "left_semi").select("document.*")
