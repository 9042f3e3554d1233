"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized, cut only where they exceed a sequence, and packed by
a grouping genetic algorithm.  Pieces are dealt by hash into shards of a few
thousand.  Each shard is evolved on several islands, and after every epoch an
island receives the best packing of its neighbour.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.shared import saved, whole_text

# Split pattern that belongs to the byte-level vocabulary.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoder(ranks: bytes):
    """Byte-level BPE encoder from the contents of a rank file."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens={})


def token_pieces(docs: DataFrame, ranks: bytes, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize every text, add the end token and cut documents longer than a sequence.

    All pieces of a long document but the first are exactly ``max_tokens``
    long.  A NULL or empty text gives one piece that holds the end token.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode_to_numpy(text, disallowed_special=()), np.uint32(end_id))
                total = len(ids)
                cuts = [0, *range((total - 1) % max_tokens + 1, total + 1, max_tokens)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[a:b]))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(pieces, PIECE_SCHEMA)


def best_fit(sizes: list[int], items: list[int], room: list[int], bin_of: list[int], capacity: int) -> None:
    """Put each item into the fullest bin that still has room, in the given order.

    ``room`` holds the free space of each bin and grows when no bin fits;
    ``bin_of`` receives the bin of each item.
    """
    free: dict[int, list[int]] = {}
    spaces = 0  # bit r is set when some bin has r tokens left
    for b, r in enumerate(room):
        if r:
            free.setdefault(r, []).append(b)
            spaces |= 1 << r
    for i in items:
        size = sizes[i]
        fitting = spaces >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            b = free[r].pop()
            if not free[r]:
                spaces ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        r -= size
        room[b], bin_of[i] = r, b
        if r:
            free.setdefault(r, []).append(b)
            spaces |= 1 << r


def fitness(sizes: np.ndarray, bin_of: np.ndarray, capacity: int) -> float:
    """Mean squared fill of the bins: full bins count more than evenly filled ones."""
    fill = np.bincount(bin_of, weights=sizes)
    return float(((fill[fill > 0] / capacity) ** 2).mean())


def crossover(sizes: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int, rng) -> np.ndarray:
    """Inject well-filled bins of ``father`` into ``mother``.

    Bins of ``mother`` that share a document with an injected bin are
    dissolved, as are some of its emptiest ones.  Their remaining documents
    are placed again by best fit.
    """
    fill = np.bincount(father, weights=sizes)
    full = np.flatnonzero(fill >= 0.999 * capacity)
    injected = np.zeros(len(fill), dtype=bool)
    injected[full[rng.random(len(full)) < 0.5]] = True
    moved = injected[father]
    mothers_fill = np.bincount(mother, weights=sizes)
    dissolved = mothers_fill < np.quantile(mothers_fill, 0.05) + 1
    dissolved[mother[moved]] = True
    kept = ~moved & ~dissolved[mother]
    child = np.full(len(sizes), -1)
    _, child[moved] = np.unique(father[moved], return_inverse=True)
    offset = int(child.max(initial=-1)) + 1
    _, numbers = np.unique(mother[kept], return_inverse=True)
    child[kept] = offset + numbers
    placed = child >= 0
    room = (capacity - np.bincount(child[placed], weights=sizes[placed])).astype(int).tolist()
    rest = np.flatnonzero(~placed)
    order = rest[np.argsort(-sizes[rest] + rng.integers(0, 24, len(rest)), kind="stable")]
    bins = child.tolist()
    best_fit(sizes.tolist(), order.tolist(), room, bins, capacity)
    return np.array(bins)


def evolve(sizes: np.ndarray, migrants: list[np.ndarray], capacity: int, seed: int,
           population: int = 4, generations: int = 6) -> np.ndarray:
    """Evolve packings of one shard on one island and return the best one.

    ``migrants`` are packings from this and the neighbouring island; the rest
    of the population starts as best fit over the documents, largest first.
    """
    rng = np.random.default_rng(seed)
    packings = [np.asarray(m) for m in migrants]
    while len(packings) < population:
        noise = rng.integers(0, 1 + 16 * len(packings), len(sizes))
        bins = [-1] * len(sizes)
        best_fit(sizes.tolist(), np.argsort(noise - sizes, kind="stable").tolist(), [], bins, capacity)
        packings.append(np.array(bins))
    scored = sorted(((fitness(sizes, p, capacity), i, p) for i, p in enumerate(packings)), key=lambda s: -s[0])
    for generation in range(generations):
        a, b = rng.choice(min(3, len(scored)), 2, replace=False)
        child = crossover(sizes, scored[a][2], scored[b][2], capacity, rng)
        scored.append((fitness(sizes, child, capacity), generation, child))
        scored = sorted(scored, key=lambda s: -s[0])[:population]
    return scored[0][2]


def pack_sequences(pieces: DataFrame, max_tokens: int = 1024, shard_pieces: int = 4096,
                   islands: int = 2, epochs: int = 2) -> DataFrame:
    """Assign every piece a sequence and its place there.

    Returns the rows of ``pieces`` with ``sequence_id`` and ``offset``.
    Repeated rows are packed separately.  An empty input gives no rows.
    """
    shards = max(1, -(-pieces.count() // shard_pieces))
    piece = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    # Numbered copies spread over the shards, as do pieces that share an id or have none.
    key = ["doc_id", "piece", "start", "length", "ids_crc32"]
    copies = pieces.groupBy(*key).agg(F.count("*").alias("copies"))
    copies = copies.select(*key, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    dealt = copies.groupBy(F.pmod(F.xxhash64(*key, "copy"), F.lit(shards)).alias("shard")).agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    dealt = saved(dealt, "packing-shards")

    def epoch(number: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for shard, island, lengths, migrants in batch[["shard", "island", "lengths", "migrants"]].itertuples(index=False):
                    sizes = np.asarray(lengths, dtype=np.int64)
                    seed = (int(shard) * 97 + int(island)) * 31 + number
                    best = evolve(sizes, list(migrants), max_tokens, seed)
                    rows.append((shard, island, fitness(sizes, best, max_tokens), best.astype(np.int32)))
                yield pd.DataFrame(rows, columns=["shard", "island", "score", "bins"])

        return run

    lengths = dealt.select("shard", F.col("pieces.length").alias("lengths"))
    state = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")).withColumn(
        "migrants", F.expr("cast(array() as array<array<int>>)")
    )
    for number in range(epochs):
        best = saved(
            state.repartition(F.col("shard"), F.col("island")).mapInPandas(
                epoch(number), "shard long, island int, score double, bins array<int>"
            ),
            "packing-epoch",
        )
        arrivals = best.unionByName(best.withColumn("island", (F.col("island") + 1) % islands))
        state = arrivals.groupBy("shard", "island").agg(F.collect_list("bins").alias("migrants")).join(lengths, "shard")

    winner = best.groupBy("shard").agg(F.max_by("bins", F.struct("score", F.col("island") * -1)).alias("bins"))
    packed = dealt.join(winner, "shard").select("shard", F.explode(F.arrays_zip("pieces", "bins")).alias("p"))
    packed = packed.select("shard", "p.pieces.*", F.col("p.bins").alias("bin"))
    # A sequence holds at most max_tokens pieces, so its window stays small.
    within = Window.partitionBy("shard", "bin").orderBy("doc_id", "piece", "length").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("shard") * F.lit(1 << 32) + F.col("bin")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(within), F.lit(0)).alias("offset"),
    )


def pack_documents(docs: DataFrame, ranks: bytes, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize and pack whole documents; see ``token_pieces`` and ``pack_sequences``."""
    return pack_sequences(saved(token_pieces(docs, ranks, max_tokens, end_id), "token-pieces"), max_tokens)
