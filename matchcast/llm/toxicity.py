"""Classify toxic text by how well two zstandard dictionaries compress it.

One dictionary is trained on ordinary text, the other on the words of toxic text
that ordinary text lacks.  A window of text that gets shorter with the toxic
dictionary at hand reads like toxic text.  How much shorter it must get, and which
share of such windows makes a document toxic, is calibrated on the labelled
documents.  Texts that share their frequent words, as those of one language do,
have their own model if enough are labelled, because the toxic words of a language
are rare among those of all.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.shared import whole_text

WINDOW_WORDS = 8
DICTIONARY_BYTES = 8192
# Shorter beginnings match nothing in a compressor, longer ones name no other words.
BEGINNING_BYTES = range(4, 33)

# Bytes of a segment and of its parts when a dictionary is trained on a few short words.
SHORT_WORDS = {"k": 32, "d": 6}


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the calibrated thresholds.

    ``chances[i]`` is the probability that a document is toxic whose share of
    windows with at least ``gain`` saved bytes is ``shares[i]`` or more, but
    less than ``shares[i + 1]``.
    """

    ordinary: bytes
    toxic: bytes
    gain: int
    shares: tuple[float, ...]
    chances: tuple[float, ...]


def compressor(content: bytes):
    """Compressor for short windows that knows ``content``; matches of four bytes count."""
    import zstandard

    # The search tables must reach back over the whole content, or its first part is never found.
    reach = max(14, len(content).bit_length())
    settings = zstandard.ZstdCompressionParameters(
        window_log=max(17, reach + 1), chain_log=reach, hash_log=reach, search_log=6, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_LAZY2, write_checksum=0, write_content_size=0, write_dict_id=0,
    )
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def saved_bytes(ordinary: bytes, toxic: bytes) -> Callable[[str | None], list[int]]:
    """Function that gives the bytes that the toxic dictionary saves in each window of a text.

    It is put before the ordinary one, so that only toxic material makes a difference.
    """
    plain, both = compressor(ordinary).compress, compressor(toxic + ordinary).compress

    def saved(text: str | None) -> list[int]:
        words = (text or "").lower().encode("utf-8", "replace").split()
        windows = (b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS))
        return [len(plain(window)) - len(both(window)) for window in windows] if toxic else [0]

    return saved


def trained_content(texts: list[list[bytes]], **settings: int) -> bytes:
    """Train a zstandard dictionary on the words of each text; without ``settings`` they are searched for."""
    import zstandard

    words = [word for text in texts for word in text]
    samples = [b" " + b" ".join(words[i : i + 8]) + b" " for i in range(0, len(words), 8)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, **settings).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it is the dictionary itself
        return b"".join(samples)[-DICTIONARY_BYTES:]


def beginnings(words: set[bytes]) -> set[bytes]:
    """All beginnings of the words, up to whole words of usual length."""
    return {word[:n] for word in words for n in BEGINNING_BYTES if n <= len(word)}


def telling_words(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> list[list[bytes]]:
    """The words of each toxic text that significantly fewer ordinary texts hold.

    Each is cut to its longest telling beginning, which stands for all words that
    share it, so inflected and compound words count together.
    """

    def tells(in_toxic: int, in_ordinary: int) -> bool:
        a, b = (in_toxic + 0.5) / (len(toxic) + 1), (in_ordinary + 0.5) / (len(ordinary) + 1)
        error = (a * (1 - a) / (len(toxic) + 1) + b * (1 - b) / (len(ordinary) + 1)) ** 0.5
        return a - b > 3 * error

    in_toxic = Counter(part for text in toxic for part in beginnings(text))
    in_toxic = {part: count for part, count in in_toxic.items() if tells(count, 0)}
    in_ordinary = Counter(part for text in ordinary for part in beginnings(text) if part in in_toxic)
    telling = {part for part, count in in_toxic.items() if tells(count, in_ordinary[part])}
    return [sorted({max(known, key=len) for word in text if (known := beginnings({word}) & telling)}) for text in toxic]


def share_of_hits(gains: list[int], least: int) -> float:
    return sum(gain >= least for gain in gains) / max(1, len(gains))


def rising_chances(shares: np.ndarray, is_toxic: np.ndarray) -> tuple[list[float], list[float]]:
    """Shares from which on a chance holds, and these chances, which rise with the share."""
    steps: list[list[float]] = []  # lowest share, toxic examples, all examples
    for share in np.unique(shares):
        same = shares == share
        steps.append([float(share), float(is_toxic[same].sum()), float(same.sum())])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, toxic, count = steps.pop()
            steps[-1][1:] = steps[-1][1] + toxic, steps[-1][2] + count
    return [step[0] for step in steps], [toxic / count for _, toxic, count in steps]


def fit(examples: pd.DataFrame) -> ToxicityModel:
    """Train and calibrate on rows of ``text`` and ``toxic``; equal texts count once.

    Without examples of both kinds every document gets the share of toxic ones.
    """
    examples = examples.groupby("text", sort=True)["toxic"].mean().round().reset_index()
    is_toxic = examples["toxic"].to_numpy() == 1
    words = [set(text.lower().encode("utf-8", "replace").split()) for text in examples["text"]]
    rng = np.random.default_rng(3)
    order = rng.permutation(len(words))
    toxic = [words[i] for i in order if is_toxic[i]]
    ordinary = [words[i] for i in order if not is_toxic[i]]
    if not toxic or not ordinary:
        return ToxicityModel(b" ", b"", 1, (0.0,), ((len(toxic) + 1) / (len(words) + 2) if toxic else 0.0,))
    common = trained_content([sorted(text) for text in ordinary])
    telling = trained_content(telling_words(toxic, ordinary), **SHORT_WORDS)
    gains = list(map(saved_bytes(common, telling), examples["text"]))
    best = None
    for least in range(1, 9):
        shares, chances = rising_chances(np.array([share_of_hits(gain, least) for gain in gains]), is_toxic)
        chance = np.array(chances)[[bisect_right(shares, share_of_hits(gain, least)) - 1 for gain in gains]]
        error = float(((chance - is_toxic) ** 2).mean())
        if best is None or error < best[0]:
            best = error, least, shares, chances
    _, least, shares, chances = best
    return ToxicityModel(common, telling, least, (0.0, *shares[1:]), tuple(chances))


@dataclass(frozen=True)
class Kinds:
    """Kinds of text told apart by frequent words: the number of each word, and the words' weights in each kind."""

    words: dict[bytes, int]
    weights: np.ndarray

    def vector(self, text: str | None) -> np.ndarray:
        """Which of the frequent words a text holds, at length one."""
        held = np.zeros(len(self.words))
        held[[self.words[word] for word in set((text or "").lower().encode("utf-8", "replace").split()) & self.words.keys()]] = 1
        return held / max(1.0, held.sum() ** 0.5)

    def of(self, text: str | None) -> int:
        return int((self.weights @ self.vector(text)).argmax())


def told_apart(texts: list[str], kinds: int = 5, frequent: int = 400, rounds: int = 15, attempts: int = 8) -> Kinds:
    """Group texts by their frequent words with k-means; of several attempts the closest groups count."""
    in_texts = Counter(word for text in texts for word in set(text.lower().encode("utf-8", "replace").split()))
    words = sorted(in_texts, key=lambda word: (-in_texts[word], word))[:frequent]
    found = Kinds({word: i for i, word in enumerate(words)}, np.zeros((1, len(words))))
    vectors, best, rng = np.array([found.vector(text) for text in texts]), -1.0, np.random.default_rng(5)
    for _ in range(attempts):
        centres = vectors[rng.choice(len(vectors), min(kinds, len(vectors)), replace=False)]
        for _ in range(rounds):
            nearest = (vectors @ centres.T).argmax(axis=1)
            sums = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
            centres = sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1))[:, None]
        closeness = float((vectors @ centres.T).max(axis=1).sum())
        if closeness > best:
            best, found = closeness, Kinds(found.words, centres)
    return found


@dataclass(frozen=True)
class ToxicityModels:
    """A model for each kind of text with enough examples, and one for all others."""

    kinds: Kinds
    own: dict[int, ToxicityModel]
    general: ToxicityModel

    def scorer(self) -> Callable[[str | None], float]:
        general, own = scorer(self.general), {kind: scorer(model) for kind, model in self.own.items()}
        return lambda text: own.get(self.kinds.of(text), general)(text)


def fit_by_kind(examples: pd.DataFrame, least_examples: int = 20) -> ToxicityModels:
    """Tell kinds of text apart and fit each that has enough toxic and ordinary examples."""
    if examples.empty:
        return ToxicityModels(Kinds({}, np.zeros((1, 0))), {}, fit(examples))
    examples = examples.sort_values(["text", "toxic"])
    kinds = told_apart(list(examples["text"]))
    own = {}
    for kind, rows in examples.groupby(examples["text"].map(kinds.of)):
        if min((rows["toxic"] == 1).sum(), (rows["toxic"] == 0).sum()) >= least_examples:
            own[kind] = fit(rows)
    return ToxicityModels(kinds, own, fit(examples))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_examples: int = 6000,
                         longest_example: int = 200_000, most_characters: int = 100_000_000) -> ToxicityModels:
    """Fit on at most ``most_examples`` labelled documents, drawn by a hash of their text.

    Examples longer than ``longest_example`` characters are left out, and so are
    those beyond ``most_characters`` in all.  Only texts and labels are used.
    Documents meet their labels as hashes and lengths; only the texts of the drawn
    examples are read after that.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    texts = docs.where(F.length("text") <= longest_example).select("doc_id", "text", F.xxhash64("text").alias("drawn"))
    sizes = texts.select("doc_id", "drawn", F.length("text").alias("length"))
    drawn = sizes.join(labels, "doc_id").orderBy("drawn", "toxic").limit(most_examples)
    running = F.sum("length").over(Window.orderBy("drawn", "toxic").rowsBetween(Window.unboundedPreceding, 0))
    drawn = drawn.withColumn("characters", running).where(F.col("characters") <= most_characters).select("doc_id", "drawn", "toxic")
    examples = drawn.toPandas()
    wanted = docs.sparkSession.createDataFrame(examples.drop_duplicates("drawn"), drawn.schema).select("doc_id", "drawn")
    found = texts.join(F.broadcast(wanted), ["doc_id", "drawn"]).select("drawn", "text").toPandas().drop_duplicates("drawn")
    return fit_by_kind(examples.merge(found, on="drawn")[["text", "toxic"]])


def scorer(model: ToxicityModel) -> Callable[[str | None], float]:
    saved = saved_bytes(model.ordinary, model.toxic)
    return lambda text: model.chances[bisect_right(model.shares, share_of_hits(saved(text), model.gain)) - 1]


def toxicity(text: Column, models: ToxicityModels) -> Column:
    """Probability that a text is toxic; NULL and empty texts have no window and score lowest."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        chance = models.scorer()
        for texts in batches:
            yield pd.Series([chance(value) for value in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, models: ToxicityModels, threshold: float = 0.5) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity(whole_text(), models) < threshold)
