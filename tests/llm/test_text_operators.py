"""Operators on whole texts, against plain Python versions, round trips and held-out rows."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from pathlens.llm import language_id, license_scan, maxent_lm, packing, quality_rules, sentence_pieces
from pathlens.llm.byte_bpe import ByteBpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, stats long, found string"
#: Texts made up for the tests, odd ones among them.
TEXTS = [None, "", " \n\t ", "a", "One two three.\nOne two three.\n\nOne two three.", "x" * 2_100_000 + " y", "é b c\U0001F600", "### | *** <a&b>", "the cat sat on the mat " * 400]


@pytest.fixture(scope="module")
def made_up(spark):
    rnd = random.Random(5)
    words = {"en": "the of and house river green walk was", "fr": "le la des maison rivière verte était dans", "de": "der die und haus fluß grün ging war"}
    rows = [(i, t, None, "s", None, 1, "x") for i, t in enumerate(TEXTS)]
    for i in range(len(TEXTS), 400):
        lang = rnd.choice(list(words))
        rows.append((i, " ".join(rnd.choices(words[lang].split(), k=rnd.randrange(60, 200))), lang, "s", None, 1, "x"))
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def plain_statistics(text):
    words, seen, duplicates = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(triples)
    again = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), duplicates, len(again)


def test_statistics_equal_plain_counts(made_up):
    labels = made_up.sparkSession.createDataFrame([(0, 1), (20, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(made_up, labels).collect()}
    for row in made_up.collect():
        r = found[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(row.text)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept == (not r.base_failed)  # nothing to learn from


def test_rules_find_the_planted_threshold():
    import pandas as pd

    rnd = np.random.default_rng(3)
    x = pd.DataFrame({m: rnd.random(900) for m in quality_rules.MEASURES})
    poor = (x["symbol_share"] > 0.7).to_numpy()
    rules = quality_rules.learn(x, poor)
    assert (quality_rules._covers(rules[0], x) == poor).mean() > 0.99
    assert quality_rules.learn(x, np.zeros(900, bool)) == ()


def test_language_of_held_out_texts(made_up):
    rows = language_id.predict_languages(made_up).join(made_up.select("doc_id", "lang", "text"), "doc_id").collect()
    known = [r for r in rows if r.held_out and r.lang]
    assert known and all(r.lang == r.lang_pred for r in known)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {0, 1, 2}


def test_texts_in_unknown_languages_are_rejected(made_up):
    model, rnd = language_id.fit(made_up), random.Random(2)
    random_text = lambda letters, n: " ".join("".join(rnd.choices(letters, k=rnd.randrange(2, 9))) for _ in range(n))
    given = {
        "far": [random_text("αβγδεζηθικλμνξοπρστυφχψω", 80), random_text("абвгдежзийклмнопрст", 300), random_text("qwxzkjvpy", 200), "½ ² ³", "12 + 5", "", None],
        "near": ["the", "the green house", "la maison verte", "der Fluß ging und die grün Haus war", *["the house and river green of the walk was " * n for n in (1, 100)]],
    }
    rows = [(kind, text) for kind, texts in given.items() for text in texts]
    for r in made_up.sparkSession.createDataFrame(rows, "kind string, text string").select("kind", "text", language_id.language(model).alias("f")).collect():
        assert r.f.rejected == (r.kind == "far"), r
        assert (r.f.lang_pred == "und") == (r.text in ("½ ² ³", "12 + 5", "", None))
    assert not [r for r in made_up.where("doc_id >= 9").select(language_id.language(model).alias("f")).collect() if r.f.rejected]


def test_language_without_labels(made_up):
    assert {r.lang_pred for r in language_id.predict_languages(made_up.where("doc_id < 5")).collect()} == {"und"}


def test_language_fit_takes_less_than_half_its_sample_unpacked():
    rnd, names = np.random.default_rng(6), [f"l{i:02d}" for i in range(12)]
    x = []
    for i in range(400 * len(names)):  # each language has n-grams of its own
        row = np.zeros((1, language_id.DIMENSIONS), np.float32)
        row[0, 600 * (i % len(names)) + rnd.integers(0, 600, 400)] = np.log1p(rnd.integers(1, 9, 400))
        x += language_id.packed(row)
        assert i or (language_id.unpacked(x) == row.astype(np.float16)).all()
    sample = pa.table({"k": range(len(x)), "l": names * 400, "fitted": [i // len(names) % 4 > 0 for i in range(len(x))], "x": x})
    tracemalloc.start()
    found = language_id.learn(sample, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("l").to_pylist() == [None, *[name for name in names for _ in range(4)]]
    assert peak < np.zeros((len(x), language_id.DIMENSIONS), np.float16).nbytes / 2


def test_packing_restores_every_token(made_up):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    given, encoder = Tokenizer.from_file(path), ByteBpe.read(path)
    pieces = packing.pack(made_up, encoder.encode, size=256).toPandas()
    for row in made_up.collect():
        ids = np.array(given.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        own, at = pieces[pieces.doc_id == row.doc_id].sort_values("start"), 0
        for p in own.itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids) == own.doc_tokens.iloc[0]
    padding = 0
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all()
        total = own.length.sum()
        padding += 0 if total & (total - 1) == 0 else 256 - total
        assert total <= 256
    assert padding < 0.02 * pieces.length.sum()
    assert packing.pack(made_up.limit(0), encoder.encode).count() == 0


def test_long_white_space_is_encoded_as_by_the_library():
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    given, encoder = Tokenizer.from_file(path), ByteBpe.read(path)
    run = " " * 1_000_001
    for text in (run, f"a{run}b {run}", f"a{run}<|endoftext|>{run}\n.", "\n" * 1_000_001 + "x", run[:99_999] + "x"):
        assert encoder.encode(text).tolist() == given.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library():
    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    ours, given, rnd = sentence_pieces.read_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(1)
    texts = [t or "" for t in TEXTS if len(t or "") < 99_999] + ["".join(rnd.choices("aabe the  inér\n.一😀X", k=rnd.randrange(60))) for _ in range(1000)]
    encoded = ours.encode(texts)
    assert [list(ids) for ids in encoded] == given.encode(texts)
    assert ours.decode(pa.array(encoded)) == texts


def test_documents_are_encoded_and_restored(made_up):
    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    pieces, given = sentence_pieces.read_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    short = made_up.where("text IS NULL OR length(text) < 99999")
    marked = short.limit(1).selectExpr("-1L AS doc_id", "'a ▁ b' AS text", *short.columns[2:])
    texts = {r.doc_id: r.text for r in short.union(marked).collect()}
    encoded = sentence_pieces.encode_documents(short.union(marked), pieces)
    found = encoded.withColumn("decoded", sentence_pieces.decoded(pieces)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.ids == given.encode(texts[r.doc_id] or "") and r.n_tokens == len(r.ids)
        assert r.restored == (r.doc_id != -1) and r.decoded == (texts[r.doc_id] or "").replace("▁", " ")
    assert sentence_pieces.encode_documents(made_up.limit(0), pieces).count() == 0


def test_unigram_pieces_equal_the_library(tmp_path):
    rnd, model = random.Random(8), ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = TrainerSpec.UNIGRAM, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    kind = ModelProto.SentencePiece
    words = {"▁", *"abcd", *("".join(rnd.choices("abcd", k=rnd.randrange(2, 5))) for _ in range(60)), *("▁" + "".join(rnd.choices("abcd", k=rnd.randrange(1, 4))) for _ in range(30))}
    special = [("<unk>", kind.UNKNOWN), ("<s>", kind.CONTROL), ("</s>", kind.CONTROL), *((f"<0x{b:02X}>", kind.BYTE) for b in range(256))]
    for piece, its in [*special, *((w, kind.NORMAL) for w in sorted(words))]:
        model.pieces.add(piece=piece, score=-rnd.uniform(1, 12) if its == kind.NORMAL else 0, type=its)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    ours, given = sentence_pieces.read_pieces(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rnd.choices("aabbccdd  xé", k=rnd.randrange(40))) for _ in range(500)]
    assert [list(ids) for ids in ours.encode(texts)] == given.encode(texts)


def test_language_model_base_score(made_up):
    rows = maxent_lm.score_texts(made_up).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r.doc_id: [*WORD.findall((r.text or "").translate(lower)), None] for r in made_up.collect()}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, own in tokens.items() if i not in held for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_words_of_a_class_depend_on_the_words_before():
    rnd = np.random.default_rng(3)
    words, counts = np.arange(10, 2510, dtype=np.uint64), rnd.integers(5, 900, 2500)
    classes = np.where(np.arange(2500) < 3, np.arange(2500) // 2, 2)  # of two words, of one and of all others
    known = maxent_lm.vocabulary_of(words, counts, classes)
    weights = rnd.normal(size=(maxent_lm.WORD_BUCKETS, maxent_lm.BRANCHES)).astype(np.float32)
    found = []
    for before in ([], [11, 12], [12, 11], [5, 11]):  # the last one begins with a word outside the vocabulary
        texts = np.array([[*before, w] for w in words], np.uint64)
        tokens, first = texts.ravel(), np.arange(len(words) + 1) * texts.shape[1]
        logs = maxent_lm.within_classes(known, weights, tokens, known.index(tokens), first)[first[1:] - 1]
        assert np.bincount(classes, weights=np.exp(logs)) == pytest.approx([1, 1, 1], abs=1e-4)
        found.append(logs)
    assert all(abs(found[i] - found[k]).max() > 0.1 for i in range(4) for k in range(i))


def test_word_order_is_learned(spark):
    pairs = [("red", "car"), ("old", "tree"), ("wet", "dog"), ("big", "house")]
    rnd = random.Random(2)
    rows = [(i, " ".join(w for _ in range(60) for w in rnd.choice(pairs))) for i in range(200)]
    rows += [(-1, "red car old tree wet dog big house"), (-2, "red tree old dog wet house big car")]
    scores = {r.doc_id: r.score for r in maxent_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[-1] > scores[-2] + 2


@pytest.mark.parametrize("texts", [[], [None, "", "one"]])
def test_language_model_of_hardly_any_text(spark, texts):
    rows = maxent_lm.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(i, 2 if t else 1) for i, t in enumerate(texts)]
    assert all(r.score <= 0 for r in rows)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "All rights reserved."), ("a/x.txt", "text"), ("a/b/c/y.txt", None),
        ("a/b/z.txt", "words\nLicensed under the Apache License, Version 2.0.\nwords"), (None, "text"), ("q/w.txt", "a licence to fly"),
    ]
    found = {r.path: (r.license, r.inherited_from) for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", None), "a/b/COPYING": ("proprietary", None), "a/x.txt": ("MIT", ""), "a/b/c/y.txt": ("proprietary", "a/b"),
        "a/b/z.txt": ("Apache-2.0", None), None: (None, None), "q/w.txt": ("MIT", ""),
    }


#: Notices between other words, as they stand in files.
WITHIN = {
    "This is the tool of the harbour office. Licensed under the Apache License, Version 2.0. It counts the boats of every day.": "Apache-2.0",
    "It sorts letters by weight and street. Released under the MIT License. Write to the office about mistakes.": "MIT",
    "Copyright 2015 The Example Authors. All rights reserved.": "proprietary",
    "boats and letters " * 5000 + "Released under the MIT License. " + "letters and boats " * 5000: "MIT",
    "A licence is a permission. Whoever needs a licence asks for one. This one is licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Whoever drives a boat needs a license from the harbour office.": None,
}
#: Notices whose wording is close to that of other licences.
VARIANTS = {
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "GPL-3.0",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1",
    "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0",
    "# SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
    "/* SPDX-License-Identifier: ISC */": "ISC",
    "Copyright (c) 2015, A. All rights reserved.\n\n" + license_scan.WORDINGS["BSD-2-Clause"][0]: "BSD-2-Clause",
    "Copyright (c) 2015, A. All rights reserved.\n\n" + license_scan.WORDINGS["BSD-3-Clause"][0]: "BSD-3-Clause",
}


@pytest.mark.parametrize("texts", [WITHIN, VARIANTS], ids=["within", "variants"])
def test_licence_of_a_notice(spark, texts):
    found = license_scan.scan_licenses(spark.createDataFrame([(f"{i}.txt", t) for i, t in enumerate(texts)], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {f"{i}.txt": name for i, name in enumerate(texts.values())}
