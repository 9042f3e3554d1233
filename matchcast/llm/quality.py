"""Decide which documents are worth keeping by weak supervision.

Simple rules look at each text and vote for it, against it, or not at all.
Expectation-maximisation learns from their agreement over all documents how
reliable each vote is.  A document stays if its probability of being good,
given all votes, is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.shared import saved, whole_text

LEAST_WORDS = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VOTES = ["length_vote", "repetition_vote", "word_vote", "symbol_vote", "letter_vote", "line_vote"]


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of every whole text; words are runs without ASCII white space.

    ``n_marks`` counts characters that are neither letters nor white space.
    """
    text = whole_text()
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    out = docs.withColumn("__words", words).withColumn("__lines", lines)
    window = F.expr("transform(sequence(0, size(__words) - 3), i -> xxhash64(__words[i], __words[i + 1], __words[i + 2]))")
    out = out.withColumn("__grams", F.when(F.size("__words") >= 3, window).otherwise(F.array().cast("array<bigint>")))
    # Sorted with their positions, equal windows are neighbours.
    placed = F.expr("sort_array(transform(__grams, (gram, i) -> struct(gram, i as at)))")
    distinct = F.size(F.array_distinct("__grams")) == F.size("__grams")
    out = out.withColumn("__placed", F.when(~distinct, placed))
    repeated = F.expr(
        "sort_array(transform(filter(sequence(0, size(__placed) - 1), i -> __placed[i].gram = get(__placed, i - 1).gram"
        " or __placed[i].gram = get(__placed, i + 1).gram), i -> __placed[i].at))"
    )
    out = out.withColumn("__repeated", F.when(F.col("__placed").isNotNull(), repeated))
    covered = F.expr(
        "aggregate(__repeated, struct(0 as words, -3 as last),"
        " (sum, at) -> struct(sum.words + least(3, at - sum.last) as words, at as last)).words"
    )
    return out.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        }
    ).drop("__words", "__lines", "__grams", "__placed", "__repeated")


def vote(against: Column, in_favour: Column | None = None) -> Column:
    """-1 against, 1 in favour, 0 for no opinion."""
    vote = F.when(against, -1)
    return (vote if in_favour is None else vote.when(in_favour, 1)).otherwise(0)


def cast_votes(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and one vote per rule."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    repeated = F.col("n_repeat_words") / words
    length = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    marks = F.col("n_marks") / F.greatest(F.col("word_chars"), F.lit(1))
    return measured.withColumns(
        {
            "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "length_vote": vote(F.col("n_words") < LEAST_WORDS),
            "repetition_vote": vote(repeated > 0.5, repeated < 0.2),
            "word_vote": vote((length < 2.5) | (length > 12)),
            "symbol_vote": vote(symbols > 0.25, symbols < 0.05),
            "letter_vote": vote(marks > 0.12, marks < 0.06),
            "line_vote": vote(F.col("n_dup_lines") * 20 > words),
        }
    )


def learn_votes(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the log-odds of a good document before any vote, and for each rule
    what each of its votes adds.  At first a vote counts as right four times
    out of five; that belief stays as a few pseudo-counts.
    """
    rules = len(patterns[0][0]) if patterns else 0
    weigh = [{-1: math.log(0.25), 0: 0.0, 1: math.log(4)} for _ in range(rules)]
    prior = 0.0
    for _ in range(steps):
        chances = [1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(weigh, votes)))) for votes, _ in patterns]
        good = 1 + sum(p * n for p, (_, n) in zip(chances, patterns))
        bad = 1 + sum((1 - p) * n for p, (_, n) in zip(chances, patterns))
        prior = math.log(good / bad)
        for rule in range(rules):
            for value, (g, b) in {-1: (2, 8), 0: (5, 5), 1: (8, 2)}.items():
                g += sum(p * n for p, (votes, n) in zip(chances, patterns) if votes[rule] == value)
                b += sum((1 - p) * n for p, (votes, n) in zip(chances, patterns) if votes[rule] == value)
                odds = math.log(g / (good + 14)) - math.log(b / (bad + 14))
                # A vote may turn out worthless, but never to mean its opposite.
                weigh[rule][value] = odds if value == 0 else max(0.0, odds * value) * value
    return prior, weigh


def judge(docs: DataFrame, columns: list[str], keep_from: float = 0.5) -> DataFrame:
    """Measure and judge all documents by their ``text``.

    Returns the named ``columns`` with measures, votes, ``quality`` and ``kept``.

    ``quality`` is the probability of a good document.  Documents with fewer
    than 50 words, or with more than half of their words in repeated windows,
    are never kept; NULL and empty texts are among them.
    """
    measured = measure(docs).select(*columns, *MEASURES, "n_marks")
    voted = saved(cast_votes(measured), "quality-votes")
    counted = voted.groupBy(*VOTES).count().collect()  # at most 3 ** 6 patterns
    prior, weigh = learn_votes([(tuple(row[:-1]), row[-1]) for row in counted])
    log_odds = F.lit(prior)
    for rule, values in zip(VOTES, weigh):
        log_odds += F.when(F.col(rule) == -1, values[-1]).when(F.col(rule) == 1, values[1]).otherwise(values[0])
    quality = 1 / (1 + F.exp(-log_odds))
    return voted.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))


def keep_good(docs: DataFrame) -> DataFrame:
    """Documents that ``judge`` keeps, with their own columns."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return judge(rows, ["document"]).where("kept").select("document.*")
