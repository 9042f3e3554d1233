"""Count the unigram tokens of texts without building them.

An Aho-Corasick automaton lists all vocabulary pieces in a word by where they
end.  Dynamic programming carries the best score and its number of pieces
from one end to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.shared import whole_text
from matchcast.llm.unigram import Vocabulary, words_of


def count_pieces(word: str, vocabulary: Vocabulary) -> int:
    """Number of pieces in the best segmentation of a word.

    Of equally good segmentations the tokenizer keeps the one whose last piece
    starts first.  The automaton lists longer pieces first, so a later piece
    must be strictly better.  A character without a piece counts as its UTF-8
    bytes.
    """
    lowest = float("-inf")
    best, counts = [0.0] + [lowest] * len(word), [0] * (len(word) + 1)
    if vocabulary.characters.issuperset(word):
        for last, (length, score, _) in vocabulary.finder.iter(word):
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], counts[last + 1] = total, counts[last + 1 - length] + 1
        return counts[-1]
    ending = [[] for _ in word]
    for last, match in vocabulary.finder.iter(word):
        ending[last].append((*match[:2], 1))
    for last, character in enumerate(word):
        if character not in vocabulary.characters:
            ending[last].append((1, vocabulary.unknown_score, len(character.encode("utf-8", "replace"))))
        for length, score, pieces in ending[last]:
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], counts[last + 1] = total, counts[last + 1 - length] + pieces
    return counts[-1]


def count_tokens(docs: DataFrame, model: bytes, columns: list[str], remembered: int = 500_000) -> DataFrame:
    """Return the named ``columns`` and ``n_tokens``, the number of tokens of ``text``.

    NULL and empty texts have none.  Each task remembers the counts of up to
    ``remembered`` words.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary, known = Vocabulary(model), {}

        def new(word: str) -> int:
            count = count_pieces(word, vocabulary)
            if len(word) <= 64:
                if len(known) >= remembered:
                    known.clear()
                known[word] = count
            return count

        get = known.get
        for texts in batches:
            yield pd.Series([sum([get(word) or new(word) for word in words_of(text)]) for text in texts], dtype="int64")

    return docs.select(*columns, counted(whole_text()).alias("n_tokens"))
