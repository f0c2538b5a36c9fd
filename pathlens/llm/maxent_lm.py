"""Hashed maximum-entropy language model with classes of words.

The probability of a word is that of its class given the classes of the three words
before it, times that of the word within its class given the two words before it. The
first factor is a softmax over hashed n-gram and skip features of classes, trained by
gradient updates that Spark computes over the class contexts of all training texts.

The second is a softmax over hashed features of words: the word before, and the one
before that with a word skipped. A class is split into small branches, so that a word
takes a few softmaxes over at most ``BRANCHES`` choices and all probabilities still add
up to one. Spark counts the features over all training texts, and one update of iterative
scaling sets each weight by the logarithm of what was observed against what was expected.

Frequent words have classes by the company they keep and by frequency; their number is
bounded, so the model fits every task. All other words form one class, and their counts
are joined to the texts by a shuffle, whatever the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.llm.language_id import holdout_remainder
from pathlens.llm.tokens import mix, owners, portions, raw_texts, sums, texts_in, texts_of, word_hashes
from pathlens.session import checkpoint_dir

END = np.uint64(0x656E64)
#: Words with classes of their own: at most so many, each seen so often in training.
FREQUENT_WORDS, MIN_COUNT = 1 << 17, 5
#: Texts are grouped by which of the most frequent words they use most; words by the group they occur in most.
SEEDS, GROUPS, BANDS = 32, 6, 5
CLASSES = GROUPS * BANDS + 2
RARE, CLOSING = CLASSES - 2, CLASSES - 1
BUCKETS = 4096
ROUNDS, RATE = 40, 0.25
#: Tasks that share the work of an update.
GRADIENTS = 6
#: Within classes: choices of a softmax, levels of them and hashed contexts.
BRANCHES, LEVELS, WORD_BUCKETS = 32, 4, 1 << 17
#: Expected observations that are added to those of a context, so that rare ones say little.
PRIOR = 10.0
#: Contexts whose sums travel in one row, and choices that are worked on at once.
ROW, PORTION = 64, 1 << 14


def tokens_of(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text's begin."""
    words, first = word_hashes(texts_of(raw))
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _mapped(documents: DataFrame, work: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """``work`` on the tokens of bounded portions of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(raw_texts(batch.column(0)), 4096, 1 << 21):
                yield pa.RecordBatch.from_pydict(work(*tokens_of(part)))

    return documents.select("text").mapInArrow(run, schema)


def _tally(codes: np.ndarray) -> dict[str, np.ndarray]:
    code, n = np.unique(codes, return_counts=True)
    return {"code": code.astype(np.int64) if code.dtype != np.uint64 else code.view(np.int64), "n": n.astype(np.int64)}


def _features(contexts: np.ndarray) -> np.ndarray:
    """Buckets of the features of contexts, coded as three classes, the latest last."""
    third, second, first = contexts // CLASSES**2, contexts // CLASSES % CLASSES, contexts % CLASSES
    kinds = [np.zeros_like(first), first, second, third, second * CLASSES + first, third * CLASSES + first]
    coded = np.stack([k.astype(np.uint64) + np.uint64(i << 32) for i, k in enumerate(kinds)], axis=1)
    return (mix(coded + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)


def _log_softmax(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    logits = sum(weights[feature] for feature in _features(contexts).T)
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by hash: their counts, classes and the branches that lead to them.

    At each level a word is the choice ``branches`` of the node ``nodes``; -1 if there is
    nothing to choose. ``prior`` holds the log share of each choice of a node, and
    ``starts`` where the node's buckets begin, of which frequent nodes have more.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray
    prior: np.ndarray
    starts: np.ndarray

    def index(self, tokens: np.ndarray) -> np.ndarray:
        """Position of each token, or -1."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, -1)

    def classes_of(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        found = np.where(at >= 0, self.classes[np.maximum(at, 0)] if len(self.words) else RARE, RARE)
        return np.where(tokens == END, CLOSING, found)


def contexts_of(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Code of the three classes before each token; before a text stands the end of another."""
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    code = np.zeros(len(classes), np.int64)
    for back in (3, 2, 1):
        before = np.concatenate([np.full(back, CLOSING), classes])[: len(classes)]
        code = code * CLASSES + np.where(place >= back, before, CLOSING)
    return code


def vocabulary_of(words: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> Vocabulary:
    """Split each class into branches, words of like frequency side by side."""
    order = np.lexsort((-counts, classes))
    sizes = np.bincount(classes, minlength=CLASSES)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spans = BRANCHES ** np.arange(LEVELS - 1, -1, -1)
    node = (np.arange(LEVELS) * CLASSES + classes[:, None]) * BRANCHES**LEVELS + place[:, None] // (spans * BRANCHES)
    chosen = sizes[classes][:, None] > spans
    codes, found = np.unique(node[chosen], return_inverse=True)
    nodes = np.full(node.shape, -1)
    nodes[chosen] = found
    branches = place[:, None] // spans % BRANCHES
    mass = np.zeros((len(codes), BRANCHES))
    np.add.at(mass, (found, branches[chosen]), np.broadcast_to(counts[:, None], node.shape)[chosen])
    with np.errstate(divide="ignore"):
        prior = np.log(mass / mass.sum(1, keepdims=True))
    width = 1 + ((WORD_BUCKETS - len(codes)) * mass.sum(1) / max(1, mass.sum())).astype(np.int64)
    return Vocabulary(words, counts, classes, nodes, branches, prior.astype(np.float32), np.concatenate([[0], np.cumsum(width)]))


def _choices(vocabulary: Vocabulary, tokens: np.ndarray, at: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Token, node, branch and the buckets of both features of every choice within classes, in portions."""
    context = np.where(tokens == END, 0, at + 2).astype(np.uint64)
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    known, starts = np.flatnonzero(at >= 0), vocabulary.starts
    for level in range(LEVELS):
        picked = known[vocabulary.nodes[at[known], level] >= 0]
        for start in range(0, len(picked), PORTION):
            token = picked[start : start + PORTION]
            node = vocabulary.nodes[at[token], level]
            buckets = []
            for back in (1, 2):
                before = np.where(place[token] >= back, context[token - back], np.uint64(0))
                hashed = mix(before + np.uint64(back << 32)) % (starts[node + 1] - starts[node]).astype(np.uint64)
                buckets.append(starts[node] + hashed.astype(np.int64))
            yield token, node, vocabulary.branches[at[token], level], np.stack(buckets)


def within_classes(vocabulary: Vocabulary, weights: np.ndarray, tokens: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log probability of each frequent word within its class; 0 for other tokens."""
    out = np.zeros(len(tokens))
    for token, node, branch, buckets in _choices(vocabulary, tokens, at, first):
        logits = vocabulary.prior[node]  # never above 0 with the trained weights, so that exp can't overflow
        logits += weights[buckets[0]]
        logits += weights[buckets[1]]
        out[token] += logits[np.arange(len(token)), branch]
        out[token] -= np.log(np.exp(logits, out=logits).sum(1))
    return out


def _trained_words(training: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights (bucket, branch) after one scaling update over all training texts.

    Both features are active in every choice, so each moves its weight by half of the
    logarithm of what was observed against what the prior shares let expect.
    """

    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(WORD_BUCKETS * BRANCHES, np.float32)
        for batch in batches:
            for part in portions(texts_in(batch.column(0)), 4096, 1 << 21):
                tokens, first = tokens_of(part)
                for _, _, branch, buckets in _choices(vocabulary, tokens, vocabulary.index(tokens), first):
                    np.add.at(seen, (buckets * BRANCHES + branch).ravel(), np.float32(1))
        for row, own in enumerate(seen.reshape(-1, ROW * BRANCHES)):
            if own.any():
                yield pa.RecordBatch.from_pydict({"row": [row], "seen": [own.tobytes()]})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[row] = total.get(row, 0.0) + np.frombuffer(own.as_buffer(), np.float32).astype(float)
        for row, own in total.items():
            yield pa.RecordBatch.from_pydict({"row": [row], "seen": [own.astype(np.float32).tobytes()]})

    schema = "row long, seen binary"
    rows = training.select("text").mapInArrow(observed, schema).repartition("row").mapInArrow(summed, schema).toArrow()
    weights = np.zeros((WORD_BUCKETS, BRANCHES), np.float32)
    for row, own in zip(rows.column("row").to_pylist(), rows.column("seen").to_pylist()):
        weights[row * ROW : (row + 1) * ROW] = np.frombuffer(own, np.float32).reshape(ROW, BRANCHES)
    for node, start in enumerate(vocabulary.starts[:-1]):
        own = weights[start : vocabulary.starts[node + 1]]
        share = np.exp(vocabulary.prior[node])
        expected = own.sum(1, keepdims=True) * share
        own[:] = np.log((own + PRIOR * share + (share == 0)) / (expected + PRIOR * share + (share == 0))) / 2
    return weights


def _vocabulary(training: DataFrame, counts: DataFrame) -> Vocabulary:
    top = counts.where((F.col("n") >= MIN_COUNT) & (F.col("code") != int(END))).orderBy(F.desc("n"), "code").limit(FREQUENT_WORDS).toArrow()
    words, n = top.column("code").to_numpy().view(np.uint64), top.column("n").to_numpy()
    seeds = words[:SEEDS]
    order = np.argsort(words)
    words, n = words[order], n[order]
    plain = vocabulary_of(words, n, np.zeros(len(words), int))

    def by_company(tokens: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        owner = owners(np.arange(len(tokens)), first)
        used = np.stack([np.bincount(owner[tokens == s], minlength=len(first) - 1) for s in seeds], axis=1) if len(seeds) else np.zeros((len(first) - 1, 1))
        at = plain.index(tokens)
        return _tally((at * SEEDS + used.argmax(1)[owner])[at >= 0])

    company = _mapped(training, by_company, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    word, group = F.floor(F.col("code") / SEEDS), F.col("code") % SEEDS
    main = company.groupBy(word.alias("word")).agg(F.max_by(group, F.struct("n", -group)).alias("seed")).toArrow()
    seed = np.zeros(len(words), int)
    seed[main.column("word").to_numpy()] = main.column("seed").to_numpy()
    largest = np.argsort(-np.bincount(seed, weights=n, minlength=SEEDS), kind="stable")[: GROUPS - 1]
    group_of = np.full(SEEDS, GROUPS - 1)
    group_of[largest] = np.arange(len(largest))
    classes = np.zeros(len(words), int)
    for g in range(GROUPS):  # bands of equal mass, the most frequent words first
        own = np.flatnonzero(group_of[seed] == g)
        own = own[np.argsort(-n[own], kind="stable")]
        mass = np.cumsum(n[own])
        classes[own] = g * BANDS + np.minimum(BANDS - 1, (mass - n[own]) * BANDS // max(1, mass[-1] if len(mass) else 1))
    return vocabulary_of(words, n, classes)


def _trained(training: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights (bucket, class) after ``ROUNDS`` gradient updates over all training contexts."""

    def observed(tokens: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        classes = vocabulary.classes_of(tokens, vocabulary.index(tokens))
        return _tally(contexts_of(classes, first) * CLASSES + classes)

    # At most CLASSES ** 4 rows, however large the corpus: a few tasks read them, each of which sends one gradient.
    seen = _mapped(training, observed, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    seen = seen.repartition(F.floor(F.col("code") / CLASSES)).sortWithinPartitions("code").checkpoint().coalesce(GRADIENTS)
    total = seen.agg(F.sum("n")).first()[0] or 1
    weights, speed, scale = np.zeros((BUCKETS, CLASSES)), np.zeros((BUCKETS, CLASSES)), np.zeros((BUCKETS, CLASSES))
    for step in range(1, ROUNDS + 1):

        def gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights.astype(np.float32)) -> Iterator[pa.RecordBatch]:
            out = np.zeros((BUCKETS, CLASSES))
            for batch in batches:
                code, n = batch.column(0).to_numpy(), batch.column(1).to_numpy() / total
                contexts, row = np.unique(code // CLASSES, return_inverse=True)
                missing = np.zeros((len(contexts), CLASSES))
                np.add.at(missing, (row, code % CLASSES), n)
                missing -= np.exp(_log_softmax(weights, contexts)) * missing.sum(1, keepdims=True)
                for feature in _features(contexts).T:
                    np.add.at(out, feature, missing)
            yield pa.RecordBatch.from_pydict({"g": [out.astype(np.float32).tobytes()]})

        parts = seen.mapInArrow(gradient, "g binary").toArrow().column("g").to_pylist()
        slope = sum(np.frombuffer(p, np.float32).reshape(BUCKETS, CLASSES).astype(float) for p in parts)
        speed, scale = 0.8 * speed + 0.2 * slope, 0.95 * scale + 0.05 * slope**2
        weights = weights + RATE * (speed / (1 - 0.8**step)) / (np.sqrt(scale / (1 - 0.95**step)) + 1e-6)
    return weights


def score_texts(documents: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Log10 probability of every whole text (doc_id, text), learned from those not held out.

    One row per document: doc_id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (unigrams with one
    added to every count) and ``score`` (the model). Words have A to Z in lower case; a
    null text counts as empty. Unseen words share the probability of one rare word.
    """
    checkpoint_dir(documents.sparkSession)
    held_out = F.coalesce(holdout_remainder("doc_id", folds) == held_out_fold, F.lit(False))
    training = documents.where(~held_out)
    counts = _mapped(training, lambda tokens, first: _tally(tokens), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).checkpoint()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    vocabulary = _vocabulary(training, counts)
    weights, word_weights = _trained(training, vocabulary), _trained_words(training, vocabulary)
    table = (_log_softmax(weights, np.arange(CLASSES**3)) / np.log(10)).astype(np.float32)
    ends = counts.where(F.col("code") == int(END)).agg(F.sum("n")).first()[0] or 0
    n_rare, v_rare = size["n"] - ends - int(vocabulary.counts.sum()), size["v"] - (ends > 0) - len(vocabulary.words)
    rare_share, base_share = np.log10(n_rare + v_rare + 1), np.log10(size["n"] + size["v"] + 1)

    @F.arrow_udf("n_tokens long, known long, base double, score double, rare array<long>")
    def scored(column: pa.Array) -> pa.Array:
        out: dict[str, list] = {"n_tokens": [], "known": [], "base": [], "score": [], "rare": []}
        for part in portions(raw_texts(column), 4096, 1 << 21):
            tokens, first = tokens_of(part)
            at = vocabulary.index(tokens)
            classes = vocabulary.classes_of(tokens, at)
            frequent, end, rare = at >= 0, tokens == END, classes == RARE
            times = np.where(end, ends, np.where(frequent, vocabulary.counts[np.maximum(at, 0)] if len(vocabulary.words) else 0, 0))
            within = within_classes(vocabulary, word_weights, tokens, at, first) / np.log(10) - np.where(rare, rare_share, 0)
            model = within + table[contexts_of(classes, first), classes]
            out["n_tokens"].append(np.diff(first))
            out["known"].append(sums(times > 0, first))
            for name, values in (("base", np.log10(times + 1.0) - base_share), ("score", model)):
                out[name].append(np.add.reduceat(values, first[:-1]))
            bounds = np.concatenate([[0], np.cumsum(sums(rare, first))]).astype(np.int32)
            out["rare"].append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens[rare].view(np.int64))))
        if not len(column):
            return pa.array([], pa.struct([("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))]))
        numbers = [pa.array(np.concatenate(out[k])) for k in ("n_tokens", "known", "base", "score")]
        return pa.StructArray.from_arrays([*numbers, pa.concat_arrays(out["rare"])], list(out))

    found = documents.select("doc_id", held_out.alias("held_out"), scored("text").alias("s")).select("doc_id", "held_out", "s.*").checkpoint()
    # Rare words: the text's own share is in ``base`` and ``score``, what their counts add is the same for both.
    rare = found.select("doc_id", F.explode("rare").alias("code")).join(counts, "code")
    added = rare.groupBy("doc_id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return found.join(added, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"), (F.col("base") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )
