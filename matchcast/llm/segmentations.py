"""Encode texts into their n best SentencePiece segmentations, and decode them.

A forward Viterbi pass over the lattice of pieces gives the best score up to
every position, the best segmentation of a word, and what its second best
loses.  Words are independent, so the best segmentations of a text differ only
in the few words where a change costs least.  For those, A-star search runs
backwards from the end of the word and uses the forward scores as an exact
heuristic, so segmentations come out best first.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.shared import whole_text
from matchcast.llm.unigram import Vocabulary, words_of

ENCODED_SCHEMA = "doc_id long, rank int, score double, ids array<int>"
LOWEST = float("-inf")
LONGEST_REMEMBERED = 64


def lattice(word: str, vocabulary: Vocabulary) -> Iterator[tuple[int, tuple[int, float, int]]]:
    """Pieces in a word by last position, longer ones first, as (last position, (length, score, piece)).

    A character that is no piece becomes one with its negative code point.
    """
    pieces = vocabulary.finder.iter(word)
    if vocabulary.characters.issuperset(word):
        return pieces
    unknown = (
        (last, (1, vocabulary.unknown_score, -ord(character)))
        for last, character in enumerate(word)
        if character not in vocabulary.characters
    )
    return heapq.merge(pieces, unknown, key=itemgetter(0))


def packed_ids(pieces: list[int], vocabulary: Vocabulary) -> bytes:
    """Token ids of pieces as 32-bit numbers; unknown characters become their UTF-8 bytes."""
    if min(pieces) >= 0:
        return array("i", pieces).tobytes()
    ids = array("i")
    for piece in pieces:
        ids.extend([piece] if piece >= 0 else [vocabulary.bytes[b] for b in chr(-piece).encode("utf-8", "replace")])
    return ids.tobytes()


def best_segmentation(word: str, vocabulary: Vocabulary) -> tuple[bytes, float, float]:
    """Ids and score of the best segmentation of a word, and what the second best loses.

    The second best leaves the best path at one position for another piece
    that ends there, so the smallest such loss on the path is its loss.
    """
    # By last position; position -1, the last entry, stands for the start of the word.
    best = [LOWEST] * len(word) + [0.0]
    second, chosen = [LOWEST] * len(word), [(0, 0.0, 0)] * len(word)
    for last, match in lattice(word, vocabulary):
        length, score, _ = match
        total = best[last - length] + score
        if total > best[last]:
            second[last], best[last], chosen[last] = best[last], total, match
        elif total > second[last]:
            second[last] = total
    pieces, loss, last = [], -LOWEST, len(word) - 1
    while last >= 0:
        loss = min(loss, best[last] - second[last])
        length, _, piece = chosen[last]
        pieces.append(piece)
        last -= length
    pieces.reverse()
    return packed_ids(pieces, vocabulary), best[len(word) - 1], loss


def best_segmentations(word: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, bytes]]:
    """Up to ``n`` segmentations of a word as (score, ids), best first."""
    best = [0.0] + [LOWEST] * len(word)
    ending: list[list[tuple[int, float, int]]] = [[] for _ in range(len(word) + 1)]
    for last, (length, score, piece) in lattice(word, vocabulary):
        end = last + 1
        ending[end].append((end - length, score, piece))
        best[end] = max(best[end], best[end - length] + score)
    # Of equal paths, the one that has come furthest goes on: its last piece starts first, as the tokenizer wants.
    found, order = [], 0
    agenda: list[tuple] = [(-best[-1], len(word), 0, 0.0, None)]
    while agenda and len(found) < n:
        _, end, _, behind, path = heapq.heappop(agenda)
        if not end:
            pieces = []
            while path:
                piece, path = path
                pieces.append(piece)
            found.append((behind, packed_ids(pieces, vocabulary)))
            continue
        for start, score, piece in ending[end]:
            if best[start] > LOWEST:
                order += 1
                total = behind + score
                heapq.heappush(agenda, (-best[start] - total, start, order, total, (piece, path)))
    return found


def cheapest(values: np.ndarray, n: int) -> list[int]:
    """Positions of the ``n`` smallest finite values, smallest first, ties by position."""
    if len(values) > n > 0:
        near = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    else:
        near = np.arange(len(values))
    near = near[np.isfinite(values[near])]
    return near[np.argsort(values[near], kind="stable")][:n].tolist()


def combined(words: dict[int, list[tuple[float, bytes]]], n: int) -> list[tuple[float, dict[int, bytes]]]:
    """The ``n`` best choices of one segmentation for each of some words.

    Returns what each choice loses against the best one, and the words that
    take a later segmentation with its ids.
    """
    choices: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
    for i, found in words.items():
        best = found[0][0]
        more = [
            (loss + best - score, {**taken, i: ids} if rank else taken)
            for loss, taken in choices
            for rank, (score, ids) in enumerate(found)
        ]
        choices = heapq.nsmallest(n, more, key=itemgetter(0))
    return choices


def gathered(values: np.ndarray, starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``values`` with the given numbers one after another, and where each ends; part i starts at ``starts[i]``."""
    first = starts[numbers]
    sizes = starts[numbers + 1] - first
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)], ends


def best_of_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``best_segmentation`` of many words at once: all ids, their number, the score and the loss of each word.

    The words stand behind each other in one text.  The forward pass goes through
    the first characters of all words, then the second ones and so on.
    """
    sizes = np.array([len(word) for word in words])
    starts = np.cumsum(sizes) - sizes
    longest = min(vocabulary.longest, int(sizes.max()))
    text = "".join(words)
    pieces = vocabulary.pieces_by_end(text, longest)
    # Pieces must not reach back into the word before.
    pieces[np.arange(longest + 1)[:, None] > np.arange(len(pieces[0])) - np.repeat(starts, sizes) + 1] = -1
    unknown = np.flatnonzero(pieces[1] < 0)
    scores = np.where(pieces >= 0, vocabulary.scores[pieces], LOWEST)
    scores[1, unknown] = vocabulary.unknown_score
    best, second = np.full((2, len(scores[0])), LOWEST)
    chosen = np.zeros(len(best), np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    ordered, many = starts[by_size], np.searchsorted(-sizes[by_size], -np.arange(int(sizes.max())), side="left")
    for at in range(int(sizes.max())):
        here = ordered[: many[at]] + at
        top, next_ = np.full((2, len(here)), LOWEST)
        kept = np.zeros(len(here), np.int64)
        for size in range(min(longest, at + 1), 0, -1):
            total = scores[size, here] + (best[here - size] if size <= at else 0.0)
            better = total > top
            next_ = np.where(better, top, np.maximum(next_, total))
            top, kept = np.where(better, total, top), np.where(better, size, kept)
        best[here], second[here], chosen[here] = top, next_, kept
    loss, used = np.full(len(words), -LOWEST), np.zeros(len(best), bool)
    word, at = np.arange(len(words)), starts + sizes - 1
    while len(word):
        used[at] = True
        loss[word] = np.minimum(loss[word], best[at] - second[at])
        at = at - chosen[at]
        more = at >= starts[word]
        word, at = word[more], at[more]
    ids, counts = pieces[chosen[used], np.flatnonzero(used)], used.astype(np.int64)
    if (ids < 0).any():
        # Unknown characters become their UTF-8 bytes.
        characters = [text[i].encode("utf-8", "replace") for i in np.flatnonzero(used)[ids < 0]]
        counts[np.flatnonzero(used)[ids < 0]] = [len(character) for character in characters]
        ids = np.repeat(ids, counts[used])
        ids[ids < 0] = np.array(vocabulary.bytes)[np.frombuffer(b"".join(characters), np.uint8)]
    return ids, np.add.reduceat(counts, starts), best[starts + sizes - 1], loss


class KnownWords:
    """Best segmentations of the words met so far, as arrays in which each word has a number."""

    def __init__(self, vocabulary: Vocabulary, most: int):
        self.vocabulary, self.most = vocabulary, most
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.scores, self.losses = np.empty(0), np.empty(0)

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new.  If there are too many, all others are forgotten."""
        new = words - self.numbers.keys()
        if self.numbers and len(self.numbers) + len(new) > self.most:
            self.forget()
            new = words
        usual = [word for word in new if len(word) <= LONGEST_REMEMBERED]
        others = [word for word in new if len(word) > LONGEST_REMEMBERED]
        found = [best_of_words(usual[i : i + 8192], self.vocabulary) for i in range(0, len(usual), 8192)]
        for word in others:
            ids, score, loss = best_segmentation(word, self.vocabulary)
            found.append((np.frombuffer(ids, np.int32), np.array([len(ids) // 4]), np.array([score]), np.array([loss])))
        if found:
            ids, counts, scores, losses = (np.concatenate(part) for part in zip(*found))
            self.numbers.update(zip(usual + others, range(len(self.numbers), len(self.numbers) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
            self.scores, self.losses = np.concatenate([self.scores, scores]), np.concatenate([self.losses, losses])


def replaced(ids: np.ndarray, ends: np.ndarray, taken: dict[int, bytes]) -> np.ndarray:
    """Ids of a text in which some words take others; ``ends`` tells where the ids of each word end."""
    parts, at = [], 0
    for word, other in sorted(taken.items()):
        parts += [ids[at : ends[word - 1] if word else 0], np.frombuffer(other, np.int32)]
        at = ends[word]
    return np.concatenate([*parts, ids[at:]])


def encode(docs: DataFrame, model: bytes, n: int = 3, remembered: int = 800_000, with_text: bool = False) -> DataFrame:
    """The ``n`` best segmentations of every text: ``doc_id``, ``rank`` from 1, ``score`` and ``ids``.

    A text with fewer segmentations has fewer rows.  NULL and empty texts have
    one, without ids.  Each task remembers up to ``remembered`` words.  With
    ``with_text`` there is also the ``text`` decoded from the ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        known = KnownWords(vocabulary, remembered)
        searched = lru_cache(remembered // 10)(lambda word: best_segmentations(word, vocabulary, n))

        def later(word: str, ids: bytes) -> list[tuple[float, bytes]]:
            """Segmentations of a word; equally good ones do not take the place of the chosen ``ids``."""
            found = searched(word) if len(word) <= LONGEST_REMEMBERED else best_segmentations(word, vocabulary, n)
            return [(found[0][0], ids), *(other for other in found if other[1] != ids)][:n]

        for doc_ids, texts in portions(batches):
            split = [words_of(text) for text in texts]
            known.learn(set().union(*split))
            rows = []
            for doc_id, words in zip(doc_ids, split):
                numbers = np.fromiter(map(known.numbers.__getitem__, words), np.int64, len(words))
                ids, ends = gathered(known.ids, known.starts, numbers)
                # Only the n - 1 words with the cheapest second segmentation can matter.
                changing = {
                    i: later(words[i], ids[ends[i - 1] if i else 0 : ends[i]].tobytes())
                    for i in cheapest(known.losses[numbers], n - 1)
                }
                score = float(known.scores[numbers].sum())
                for rank, (loss, taken) in enumerate(combined(changing, n), 1):
                    rows.append((doc_id, rank, score - loss, replaced(ids, ends, taken) if taken else ids))
            yield as_batch(rows, vocabulary if with_text else None)

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(run, ENCODED_SCHEMA + (", text string" if with_text else ""))


def portions(batches: Iterator[pa.RecordBatch], characters: int = 1 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of a few documents at a time: about ``characters``, or one longer text."""
    for batch in batches:
        doc_ids, texts, held = [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held > characters:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
        if texts:
            yield doc_ids, texts


def as_batch(rows: list[tuple[int, int, float, np.ndarray]], vocabulary: Vocabulary | None) -> pa.RecordBatch:
    doc_ids, ranks, scores, ids = zip(*rows)
    ends = np.cumsum([0, *map(len, ids)])
    ids = np.concatenate(ids)
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()), "rank": pa.array(ranks, pa.int32()), "score": pa.array(scores, pa.float64()),
        "ids": pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids)),
    }
    if vocabulary:
        text, piece_ends = gathered(vocabulary.piece_bytes, vocabulary.piece_starts, ids)
        text, text_ends = text.tobytes(), np.concatenate([[0], piece_ends])[ends]
        # The space in front belongs to the encoding.
        columns["text"] = pa.array([text[start + 1 : end].decode("utf-8", "replace") for start, end in zip(text_ends, text_ends[1:])], pa.string())
    return pa.record_batch(columns)


def decoded(ids: Column, model: bytes) -> Column:
    """The text that token ids stand for."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = Vocabulary(model).processor
        for ids in batches:
            yield ids.map(lambda row: processor.decode(row.tolist()))

    return text(ids)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``ids`` by the ``text`` they stand for."""
    kept = [column for column in encoded.columns if column not in ("ids", "text")]
    return encoded.select(*kept, decoded(F.col("ids"), model).alias("text"))
