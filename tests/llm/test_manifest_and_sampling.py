"""Manifest, byte-pair ids and importance resampling against plain Python versions."""

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pathlens.llm import byte_pairs, importance, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, tree int, slot long"
#: Texts made up for the tests, odd ones among them.
TEXTS = [None, "", " \n\t ", "x" * 30_000, "aé\U0001F600 b", "  two   spaces ", "Don't we'll 12345 <|endoftext|>", "word " * 3000]


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(n, seed=4):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(n):
        text = TEXTS[i] if i < len(TEXTS) else " ".join(rnd.choices(words[: 300 if i % 3 else 40], k=rnd.randrange(5, 60)))
        # Ids are negative, dense, sparse and beyond 32 bits.
        doc_id = i - 5 if i < n // 2 else i * 1_000_003 if i < n - 20 else (1 << 50) + i * 70_000
        rows.append((doc_id, text, rnd.choice([None, "en", "en", "en", "é", "z"]), rnd.choice(["a", None]), None if i % 9 == 0 else len(text or ""), "x", 1, 2))
    rnd.shuffle(rows)
    return rows


def plain_tree(leaves):
    """Root and, for each leaf, the joined siblings on its way up."""
    at, proofs, row = list(range(len(leaves))), [""] * len(leaves), leaves
    while len(row) > 1:
        for i, slot in enumerate(at):
            first = slot // 2 * 2
            proofs[i] += "".join(x for k, x in enumerate(row[first : first + 2], first) if k != slot)
            at[i] = slot // 2
        row = [h("".join(row[i : i + 2])) for i in range(0, len(row), 2)]
    return row[0], proofs


def leaf_of(row, n_chars):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], n_chars, row[1])))


def test_manifest_equals_a_plain_tree(spark):
    rows = documents(2600)
    want, roots = {}, {}
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        own = sorted(r for r in [(r[0], leaf_of(r, r[4])) for r in rows if r[2] == lang])
        roots[lang], proofs = plain_tree([leaf for _, leaf in own])
        want |= {doc_id: (leaf, lang, proof) for (doc_id, leaf), proof in zip(own, proofs)}
    root, last = plain_tree([roots[lang] for lang in langs])

    leaf = lambda n: F.sha2(merkle.encoded_fields(["doc_id", "source", "lang", n, "text"]), 256)
    given = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(given, "doc_id", "lang", leaf("n_chars"), leaf(F.col("n_chars") + F.when(F.col("doc_id") % 7 == 0, 1).otherwise(0))).collect()
    assert len(found) == len(rows)
    changed = {r[0] for r in rows if r[0] % 7 == 0 and r[4] is not None}
    for r in found:
        own, lang, proof = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (own, roots[lang], root)
        assert r.proof_sha256 == h(proof + last[langs.index(lang)])
        assert r.verified == (r.folded_root == root) == (r.doc_id not in changed)


def test_manifest_of_odd_tables(spark):
    given = spark.createDataFrame([(3, "a", None, None, 1, "", 0, 0)], SCHEMA)
    leaf = F.sha2("text", 256)
    one = merkle.manifest(given, "doc_id", "lang", leaf).first()
    assert (one.leaf, one.subroot, one.root, one.folded_root, one.proof_sha256) == (*[h("a")] * 4, h(""))
    assert merkle.manifest(given.limit(0), "doc_id", "lang", leaf).count() == 0
    # A null id stands first; of two rows with one id the lesser leaf is in the tree.
    leaves = {t: h(t) for t in "abc"}
    rows = [(None, "a", "x", None, 1, "", 0, 0), (5, "b", "x", None, 1, "", 0, 0), (5, "c", "x", None, 1, "", 0, 0)]
    found = {r.leaf: r for r in merkle.manifest(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", leaf).collect()}
    least = min(leaves["b"], leaves["c"])
    assert {r.root for r in found.values()} == {h(leaves["a"] + least)}
    assert {x for x, r in found.items() if r.verified} == {leaves["a"], least}


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return byte_pairs.BytePairs.read(path), tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, vocabulary):
    pairs, library = vocabulary
    rnd = random.Random(8)
    texts = TEXTS + ["".join(rnd.choices("abé \n'sß你", k=rnd.randrange(9000))) for _ in range(20)]
    given = spark.createDataFrame([(i, t, None, None, None, "", 0, 0) for i, t in enumerate(texts)] * 2, SCHEMA)
    encoded = byte_pairs.encode_documents(given, pairs)
    for r in encoded.collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    for r in byte_pairs.encoding_digests(encoded).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), h(",".join(map(str, ids))), h(texts[r.doc_id] or ""))
    assert byte_pairs.encode_documents(given.limit(0), pairs).count() == 0


def test_a_run_of_a_million_spaces_is_encoded(vocabulary):
    pairs, _ = vocabulary
    text = " " * 1_000_000 + "x"
    assert pairs.decode(pairs.encode([text])[0]) == text.encode()


def test_memory_for_merging_does_not_grow_with_the_number_of_new_words(vocabulary):
    pairs, library = vocabulary
    rnd = random.Random(3)
    text = " ".join("".join(rnd.choices("aeinorstß", k=12)) for _ in range(100_000))
    pairs.encode(["warm up"])
    tracemalloc.start()
    ids, _ = pairs.encode([text])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == library.encode_ordinary(text)
    assert most < 80e6


def test_ids_stay_right_when_matches_are_forgotten_or_found_one_by_one(vocabulary, monkeypatch):
    pairs, library = vocabulary
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 10)
    monkeypatch.setattr(byte_pairs, "MATCHES_AT_ONCE", 7)
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 40)
    rnd = random.Random(4)
    texts = ["".join(rnd.choices("abcé  \n'sß你7", k=rnd.randrange(80))) for _ in range(50)] + ["", "x" * 500]
    ids, bounds = pairs.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library.encode_ordinary_batch(texts)


def test_ids_decode_alone_and_missing_ones_are_refused(spark, vocabulary):
    pairs, _ = vocabulary
    rows = spark.createDataFrame([(0, [0, 1]), (1, None), (2, []), (3, [2])], "doc_id int, ids array<int>")
    single = [pairs.decode(np.array([i])) for i in range(3)]
    found = {r.doc_id: bytes(r.decoded) for r in rows.select("doc_id", byte_pairs.decoded(pairs).alias("decoded")).collect()}
    assert found == {0: single[0] + single[1], 1: b"", 2: b"", 3: single[2]}
    with pytest.raises(IndexError):
        pairs.decode(np.array([10_000_000]))


def plain_features(text, max_words):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("max_words, percent", [(1, 10), (3, 37)])
def test_resampling_equals_a_plain_sort(spark, monkeypatch, max_words, percent):
    monkeypatch.setattr(importance, "PART_BYTES", 50)
    rows, wanted = documents(1500), [(f"i{k}", f"w{k} W{k + 1} w3. é") for k in range(30)] + [("n", None)]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 500
    s = Counter(bucket(f) for r in rows for f in plain_features(r[1], max_words)[1])
    t = Counter(bucket(f) for _, text in wanted for f in plain_features(text, max_words)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    want, eligible = {}, []
    for doc_id, text, *_ in rows:
        n_words, features = plain_features(text, max_words)
        weight = sum(gain[bucket(f)] for f in features)
        score = weight + math.floor(-1000 * math.log(-math.log((int(h(f"2024:{doc_id}")[:8], 16) + 0.5) / 4294967296)))
        want[doc_id] = (len(features), weight, score)
        eligible += [(-score, doc_id)] * (n_words >= 20)
    rank = {doc_id: i for i, (_, doc_id) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1)}
    target = spark.createDataFrame(wanted, "item_id string, text string")
    found = importance.resample(spark.createDataFrame(rows, SCHEMA).repartition(6), target, percent=percent, max_words=max_words, buckets=500).collect()
    assert len(found) == len(rows) and rank
    for r in found:
        assert (r.n_features, r.weight, r.score, r["rank"]) == (*want[r.doc_id], rank.get(r.doc_id))


def test_cutoff_among_ties_and_wide_brackets(spark):
    scores = spark.range(5000).select(F.when(F.col("id") < 4000, 7).otherwise(F.col("id")).cast("long").alias("score"), F.col("id").alias("doc_id"))
    for wanted in (1, 1000, 1001, 3333, 5000):
        want = sorted((-(7 if i < 4000 else i), i) for i in range(5000))[wanted - 1]
        for accuracy in (3, 10_000):
            assert importance.cutoff(scores, wanted, 5000, "doc_id", accuracy) == (-want[0], want[1])


def test_resampling_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert importance.resample(empty, empty).count() == 0
