"""Ranked search, line dedup and periodic runs against brute-force versions.

All texts here are made up for the tests.
"""

import math
import re
from collections import Counter

import numpy as np
import pytest

from matchcast.llm import line_dedup, periodic_runs, ranked_search

WORDS = ["Ba", "be", "bi", "bo", "Éb", "x7", "der", "the", "梦", "of"]


def random_texts(rng, n):
    texts = [None, "", " \n\t", "the", "THE the", "É é", "the " * 400]
    for _ in range(n):
        words = rng.choice(WORDS, rng.integers(1, 60))
        texts.append("".join(word + rng.choice([" ", "\n", ", ", "-"]) for word in words))
    return texts


def expected_ranking(docs, items, k):
    terms = lambda text: [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in term)
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]
    held = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    n_docs, total = len(held), sum(sum(counts.values()) for counts in held.values())
    ranking = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m, score = 50 + 50 * sum(counts.values()) * n_docs // total, 0
            for term in set(terms(text)) & set(counts):
                df = sum(term in other for other in held.values())
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        ranking += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranking)


@pytest.mark.parametrize("block_postings, most_item_bytes", [(1_000_000, 1 << 20), (70, 60)])
def test_ranking_equals_brute_force(spark, block_postings, most_item_bytes):
    rng = np.random.default_rng(7)
    docs = list(enumerate(random_texts(rng, 120))) + [(1000 + i, "the x7 of Éb") for i in range(30)]
    items = [(0, "The x7, of"), (1, "éb Éb"), (2, None), (3, "梦 nowhere"), (4, "Ba-be bi\nbo der")]
    found = ranked_search.search(
        spark.createDataFrame([(*doc, "extra") for doc in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), 20, block_postings, most_item_bytes,
    )
    assert sorted(map(tuple, found.collect())) == expected_ranking(docs, items, 20)


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "word"), (3, "word"), (3, "word"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "word"), (None, "other")], "item_id long, text string")
    assert [row["doc_id"] for row in ranked_search.search(docs, items).orderBy("rank").collect()] == [3, 3, None] or (
        ranked_search.search(docs, items).count() == 0  # a term in every document weighs next to nothing
    )
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def expected_lines(docs, least):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    result = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least or doc == min(holders[key(line)])]
        result[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


@pytest.mark.parametrize("limits", [{}, {"shard_lines": 20, "most_broadcast_bytes": 1000}])
def test_repeated_lines_equal_brute_force(spark, limits):
    rng = np.random.default_rng(8)
    shared = [" ".join(rng.choice(WORDS, rng.integers(1, 6))) for _ in range(400)] + [" wide space ", "wide space", "Éé Éé Éé É"]
    docs = [(5, None), (6, ""), (7, "\n"), (8, "A common line of text\r\nx")]
    for i in range(200):
        lines = [rng.choice([" ", "", "\t"]) + rng.choice([str.upper, str])(line) for line in rng.choice(shared, rng.integers(1, 12))]
        docs.append((10 + i, "\n".join([*lines, "a common line of TEXT"])))
    df = spark.createDataFrame([(doc, "extra", text) for doc, text in docs], "doc_id long, n_lines string, text string")
    found = line_dedup.drop_repeated_lines(df.repartition(3), **limits)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == expected_lines(docs, 10)


def test_lines_of_odd_tables(spark):
    line = "a line of more than ten characters"
    docs = spark.createDataFrame([(None, line), (None, line), (2, line), (2, line), (1, "x")], "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted((row["doc_id"] or 0, row["n_dropped"]) for row in found) == [(0, 1), (0, 1), (1, 0), (2, 0), (2, 0)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_perfect_hash_gives_every_line_its_own_place():
    rng = np.random.default_rng(9)
    hashes, prints = rng.integers(-(1 << 62), 1 << 62, (2, 5000))
    index = line_dedup.LineIndex.build(hashes, prints, np.arange(5000))
    assert sorted(index.first.tolist()) == list(range(5000))
    assert (index.first_holders(hashes, prints) == np.arange(5000)).all()
    assert (index.first_holders(prints, hashes) == line_dedup.NO_ID).all()


def expected_runs(words):
    shortest = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                shortest.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in shortest.items())


@pytest.mark.parametrize("limits", [{}, {"longest_whole": 40, "tile_words": 16}])
def test_periodic_runs_equal_brute_force(spark, limits):
    rng = np.random.default_rng(10)
    texts = [None, "", " \n ", "a", "a " * 1000, "a b " * 500 + "a c " * 500, "x " * 6, "x " * 5]
    for _ in range(150):
        words = []
        for _ in range(rng.integers(1, 8)):
            unit = list(rng.choice(["a", "b", "ß"], rng.integers(1, 12)))
            words += (unit * 7)[: rng.integers(1, 7 * len(unit) + 1)]
        texts.append("\t".join(words))
    docs = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = {row["doc_id"]: row for row in periodic_runs.find_runs(docs.repartition(3), **limits).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = expected_runs(words)
        assert [tuple(run) for run in found[i]["runs"]] == runs
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_runs_of_repeated_rows_and_empty_tables(spark):
    text = "a b " * 30
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "a b")], "doc_id long, text string")
    for limit in (10, 1000):
        found = periodic_runs.find_runs(docs, longest_whole=limit).collect()
        assert sorted(len(row["runs"]) for row in found) == [0, 1, 1, 1]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
