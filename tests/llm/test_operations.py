"""Each operation against a brute-force version, a tokenizer library or an exact round trip.

All texts, keys, numbers and vectors here are made up for the tests.
"""

import os
import re
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchcast.llm import (
    license_scan, neighbours, ngram_join, personal_data, quality, secret_scan, segmentations, sequence_packing,
    token_counts, toxicity, unigram,
)
from matchcast.llm.queries import segmentations_of_documents, tokenizer_file, toxicity_of_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")

WORDS = ["".join(letters) for letters in product("aeiou", "bdkl", "aeiou", "mnst")]
ODD = [None, "", "  \n\t ", "one", "ß é 梦 \U0001f600  two   spaces ", "x" * 30_000, " ".join(WORDS * 20)]


def table(spark, texts):
    """Documents with an extra column whose name an operation uses itself."""
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_token_counts_and_segmentations_equal_the_library(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Tokenizer, models

    file = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(file)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    # This library's one-best search adds scores in single precision, so counts are held against another one.
    pieces = [(library.id_to_piece(i), library.get_score(i)) for i in range(library.get_piece_size())]
    other = Tokenizer(models.Unigram(pieces, 0, True))
    texts = ["Hello there", "the cat", "a", ""]
    docs = table(spark, [*texts, None])
    counts = by_id(token_counts.count_tokens(docs, file, ["doc_id"]))
    encoded = segmentations.encode(docs, file, 4)
    found = {(row["doc_id"], row["rank"]): list(row["ids"]) for row in encoded.collect()}
    for i, text in enumerate(texts):
        if text:
            assert counts[i]["n_tokens"] == len(other.encode(f" {text}".replace(" ", unigram.SEPARATOR)).ids)
            expected = library.nbest_encode_as_ids(text, 4)
            mine = [found[i, rank] for rank in range(1, len(expected) + 1)]
            total = lambda ids: sum(library.get_score(i) for i in ids)  # equally good ones may swap places
            assert [total(ids) for ids in mine] == [total(ids) for ids in expected]
    assert counts[4]["n_tokens"] == 0 and found[4, 1] == []
    decoded = segmentations.decode(encoded, file).where("doc_id < 4").collect()
    assert all(row["text"] == texts[row["doc_id"]] for row in decoded)


def test_odd_texts_round_trip(spark):
    file = tokenizer_file("piece_bpe_32k.model")
    decoded = segmentations.decode(segmentations.encode(table(spark, ODD), file, 1), file).collect()
    assert {row["doc_id"]: row["text"] for row in decoded} == {i: text or "" for i, text in enumerate(ODD)}


def test_segmentations_of_stored_documents_are_decoded(spark, scratch):
    table(spark, ["Hello there", "the cat"]).write.parquet(f"{scratch}/documents.parquet")
    rows = segmentations_of_documents(spark, scratch).collect()
    assert len(rows) == 6 and all(row["text"] == ["Hello there", "the cat"][row["doc_id"]] for row in rows)


def test_word_segmentations_are_the_best_of_all():
    vocabulary = unigram.Vocabulary(tokenizer_file("piece_bpe_32k.model"))
    scores = {p: vocabulary.finder.get(p)[1] for p in vocabulary.pieces if p in vocabulary.finder}
    word = "▁there"
    every = []
    for cuts in product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        if all(part in scores for part in parts):
            every.append(sum(scores[part] for part in parts))
    best = segmentations.best_segmentations(word, vocabulary, 5)
    assert [score for score, _ in best] == sorted(every, reverse=True)[:5]
    ids, score, loss = segmentations.best_segmentation(word, vocabulary)
    assert (score, ids) == best[0] and loss == pytest.approx(best[0][0] - best[1][0])


def test_packing_keeps_every_token_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    library.encode_special_tokens = True
    texts = [*ODD, *[" ".join(WORDS[: 5 + i % 200]) for i in range(300)]]
    packed = sequence_packing.pack_documents(table(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken"), 128).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = packed[packed.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 128).all()
        for piece in pieces.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= 128
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 128 + 1


def test_pieces_without_an_id_are_dealt_over_all_shards(spark):
    rows = [(None, 0, 0, 10 + i % 50, i if i < 200 else 7) for i in range(400)]
    packed = sequence_packing.pack_sequences(spark.createDataFrame(rows, sequence_packing.PIECE_SCHEMA), 100, shard_pieces=40).toPandas()
    shards = (packed["sequence_id"] // (1 << 32)).value_counts()
    assert len(packed) == 400 and len(shards) == 10 and shards.max() < 80


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = [list(rng.choice(WORDS, 60)) for _ in range(12)]
    texts = list(ODD)
    for words in base:
        for edits in (0, 0, 1, 2, 3):
            copy = list(words)
            for at in rng.choice(60, edits, replace=False):
                copy[at] = "EDIT" + str(rng.integers(1_000_000))
            texts.append(" ".join(copy))
    split = re.compile(r"[^\x20\x09-\x0D]+")
    sets = []
    for text in texts:
        words = split.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(ngram_join.near_duplicate_groups(table(spark, texts), block_sets=16))
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = ngram_join.one_per_group(table(spark, texts))
    assert kept.count() == len(set(group)) and kept.columns == ["doc_id", "text", "component"]


def test_documents_without_an_id_of_their_own_are_not_lost(spark):
    texts = [" ".join(WORDS[at : at + 40]) for at in (0, 40, 80, 120)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[3]), (1, texts[0]), (None, None)]
    kept = ngram_join.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row["text"] or "" for row in kept) == sorted([*texts, ""])


def test_neighbours_have_high_recall_and_exact_distances(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (5, vectors[5].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 50 == 0, block_rows=200, chunk_rows=5).toPandas()
    hits = 0
    for query in range(0, 600, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        mine = found[found.query_id == query].sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine.score, distance[mine.vec_id], rtol=1e-12)
        hits += len(set(mine.vec_id) & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 120


def test_secrets_are_scanned_once_per_content(spark):
    key = "AKIA" + "A1" * 8
    text = f'💡 token = "{"0f" * 20}" {key} password=short'
    docs = table(spark, [text, text, None, "nothing"])
    found, added = secret_scan.scan_history(docs.select("doc_id", "text"))
    rows = by_id(found)
    assert added.count() == 3
    assert (rows[1]["n_assign"], rows[1]["n_access"], rows[1]["n_hex"]) == (1, 1, 1)
    start = text.index(key)
    assert f"access:{start}:{start + len(key)}" in rows[0]["spans"].split(",") and rows[2]["spans"] == ""
    again, none_added = secret_scan.scan_history(docs.select("doc_id", "text"), added)
    assert none_added.count() == 0 and by_id(again)[0]["spans"] == rows[0]["spans"]


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = np.random.default_rng(3)
    prose = [" ".join(rng.choice(["plain", "words", "about", "many", "things"] + WORDS, 120)) + "." for _ in range(60)]
    junk = [" ".join(word + "###$$$" for word in rng.choice(WORDS, 120)) for _ in range(20)]
    repeated = " ".join(["again and again"] * 60)
    docs = table(spark, [*prose, *junk, repeated, None, "", "short text"])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == list(range(60))
    measured = by_id(quality.judge(docs, ["doc_id"]))[80]
    assert (measured["n_words"], measured["n_repeat_words"], measured["base_failed"]) == (180, 180, True)


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(4)
    texts, labels = [], []
    for i in range(400):
        words = list(rng.choice(WORDS, 80))
        if i % 4 == 0:
            words[10:50:10] = ["grumblefink", "snotwhistle", "grumblefink", "snotwhistle"]
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, [*texts, None, ""])
    known = spark.createDataFrame(labels[:300], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, known)
    scores = by_id(docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")))
    right = sum((scores[i]["score"] >= 0.5) == bool(toxic) for i, toxic in labels[300:])
    assert right >= 95 and scores[400]["score"] < 0.5
    assert toxicity.fit(pd.DataFrame({"text": [], "toxic": []})).chances == (0.0,)


def test_rare_toxic_word_stems_of_a_language_are_learned():
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1200):  # made-up words; each toxic one of the small language has an ending of its own
        language, toxic = ("small" if i % 10 == 0 else "large"), int(i % 4 == 0)
        words = list(rng.choice(WORDS if language == "large" else [word[::-1] + "q" for word in WORDS], 60))
        if toxic:
            words[5:60:12] = [f"snozzwump{end}" for end in rng.choice(WORDS, 5)] if language == "small" else ["grumblefink"] * 5
        rows.append((" ".join(words), toxic, language))
    examples = pd.DataFrame(rows, columns=["text", "toxic", "language"])
    score = toxicity.fit_by_kind(examples[:1000][["text", "toxic"]]).scorer()
    held_out = examples[1000:].query("language == 'small'")
    assert [int(score(text) >= 0.5) for text in held_out["text"]] == list(held_out["toxic"])


def test_toxicity_depends_on_the_text_alone(spark, scratch):
    rng = np.random.default_rng(11)
    texts = [" ".join([*rng.choice(WORDS, 30), *(["grumblefink"] * 4 if i % 3 == 0 else [])]) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = []
    for lang, source in (("en", "a"), ("de", "b")):
        folder = f"{scratch}/{lang}"
        rows = [(i, text, lang if i % 2 else "fr", source) for i, text in enumerate([*texts, None, ""])]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        scores.append({i: row["score"] for i, row in by_id(toxicity_of_documents(spark, folder)).items()})
    assert scores[0] == scores[1] and len(scores[0]) == 202
    assert toxicity_of_documents(spark, folder).where("predicted = 1").count() == 67


def test_dictionary_training_reads_every_example():
    early = [[f"{zlib.crc32(bytes([i, j % 256, j // 256])):08x}".encode() for j in range(2000)] for i in range(250)]
    late = [[b"latecomers", *(word.encode() for word in WORDS[:7])]] * 60_000
    assert b"latecomers" in toxicity.trained_content(early + late)


def test_personal_data_is_found_and_redacted(spark):
    text = "💡 write a.b@c.example.org, +1 (017) 555-7713, 10.0.0.256 10.0.0.255 or 4539 1488 0343 6467."
    docs = table(spark, [text, None, "", "a@b", "9" * 5000])
    spans = {s["kind"]: text[s["start"] : s["end"]] for s in by_id(personal_data.find_personal_data(docs, ["doc_id"]))[0]["spans"]}
    assert spans == {"email": "a.b@c.example.org", "phone": "+1 (017) 555-7713", "ip": "10.0.0.255", "card": "4539 1488 0343 6467"}
    clean = by_id(personal_data.redact(docs))
    assert clean[0]["text"] == "💡 write [email], [phone], 10.0.0.256 [ip] or [card]."
    assert [clean[i]["text"] for i in (1, 2, 3)] == [None, "", "a@b"]


def test_licenses_come_from_headers_or_the_directory_above(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("c/y.py", None),
        ("c/z.py", "Licensed under the Apache License, Version 2.0.\n" + "code " * 50), ("a/b/x.py", "code"),
    ]
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, path string, text string")
    found = by_id(license_scan.scan_licenses(files, ["doc_id"]))
    assert [found[i]["license"] for i in range(5)] == ["MIT", "MIT", None, "Apache-2.0", "MIT"]
    assert [found[i]["inherited_from"] for i in range(5)] == [None, "a", None, None, "a"]


def test_loose_personal_data_is_redacted_however_much_there_is(spark):
    # All numbers and addresses are made up for this test.
    texts = ["write to jo [at] mail [dot] example [dot] org", "born 1980-01-15", "call 2024-01-15", "hotel 0301234567"]
    evident = table(spark, texts + [f"My phone number: 030 55501{i:02}" for i in range(60)])
    clean = by_id(personal_data.redact(evident))
    assert [clean[i]["text"] for i in range(4)] == ["write to [spelled_email]", "born [number]", *texts[2:]]
    assert all(clean[i]["text"] == "My phone number: [number]" for i in range(4, 64))
    texts = []
    for i in range(100):
        cue = "phone" if i % 2 else "and"
        texts += [f"{cue} +1 (017) 555-{i:04}", f"{cue} 030 5550{i:03}", f"{cue} 031 5550{i:03}", f"and 99{i:014}"]
    clean = by_id(personal_data.redact(table(spark, texts)))
    assert [("[number]" in clean[i]["text"]) for i in range(400)] == [i % 4 in (1, 2) for i in range(400)]


def test_short_files_with_a_notice_pass_no_license_on(spark):
    rows = [(0, "a/notes.txt", "Released under the MIT License."), (1, "a/x.py", "code")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = by_id(license_scan.scan_licenses(files, ["doc_id"]))
    assert [found[i]["license"] for i in range(2)] == ["MIT", None]


def test_full_texts_notices_and_identifiers_are_recognised(spark):
    texts = dict(license_scan.full_texts())
    expected = [(text.replace("<year>", "2020").replace("\n", "\n# "), name) for name, text in texts.items()]
    expected += [
        ("Released under the MIT License.\nCopyright (c) 2020 A. Writer", "MIT"),
        ("// SPDX-License-Identifier: MPL-2.0\ncode", "MPL-2.0"),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0\ncode", "MIT OR Apache-2.0"),
        ("# " + texts["MIT"].replace("\n", "\n# ") + "\n" + "\n".join(f"{word} = {word}1" for word in WORDS), "MIT"),
        ("# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either "
         "version 3 of the License, or\n# (at your option) any later version.", "GPL-3.0"),
        ("She lost her driving licence on the way to the coast.", None), ("Copyright (c) 2020 A. Writer", None),
    ]
    docs = table(spark, [text for text, _ in expected])
    found = by_id(docs.select("doc_id", license_scan.stated_license(F.col("text")).alias("stated")))
    assert [found[i]["stated"]["license"] for i in range(len(expected))] == [name for _, name in expected]


def test_empty_tables_give_no_rows(spark):
    docs = table(spark, [])
    file, ranks = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.tiktoken")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [
        token_counts.count_tokens(docs, file, ["doc_id"]), segmentations.encode(docs, file),
        sequence_packing.pack_documents(docs, ranks), ngram_join.near_duplicate_groups(docs),
        neighbours.nearest(vectors, F.lit(True)), secret_scan.scan_history(docs)[0], quality.keep_good(docs),
        toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs, docs.selectExpr("doc_id", "0 as toxic"))),
        personal_data.redact(docs), license_scan.scan_licenses(docs.withColumn("path", F.lit("a")), ["doc_id"]),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_rare_forms_of_personal_data_count_among_many_numbers(spark):
    def spans(n, strict, cued, digits):
        features = ", ".join(f"'{name}', double({digits if name == 'digits' else 0})" for name in personal_data.FEATURES)
        kind = "phone" if strict else "number"
        return spark.range(n).selectExpr(
            f"array(named_struct('kind', '{kind}', 'start', int(id), 'end', int(id) + 9, 'strict', {strict}, 'cued', {cued}, "
            f"'evident', {cued}, {features})) as proposed"
        )

    proposed = spans(25, True, True, 12).unionByName(spans(25, False, True, 12)).unionByName(spans(40_000, False, False, 9))
    is_personal = personal_data.learn(proposed, 3, 2, 0.95)
    forms = spans(1, False, False, 12).unionByName(spans(1, False, False, 9))
    assert [row[0] for row in forms.select(is_personal(F.col("proposed")[0])).collect()] == [True, False]


def test_toxicity_examples_are_the_first_texts_by_hash(spark, monkeypatch):
    texts = [f"text {i % 40}" for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (61, "x" * 50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 62)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "fit_by_kind", lambda examples: sorted(map(tuple, examples.values)))
    found = toxicity.train_toxicity_model(docs, labels, most_examples=30, longest_example=40, most_characters=120)
    rows = docs.where("doc_id < 60").join(labels, "doc_id").selectExpr("xxhash64(text) as hash", "toxic", "text").collect()
    expected, characters = [], 0
    for _, toxic, text in sorted(map(tuple, rows))[:30]:
        characters += len(text)
        if characters <= 120:
            expected.append((text, toxic))
    assert found == sorted(expected)
