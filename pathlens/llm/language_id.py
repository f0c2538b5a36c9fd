"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a vector of hashed byte 2-, 3- and 4-grams (letters only, word
edges kept), weighted by 1 + log count and inverse document frequency and scaled
to length 1. Every language has several centroids, found by spherical k-means
over its training texts, so that different registers of one language need not
share one average. A text takes the language of the centroid with the largest
cosine.

A text too far from its centroid is rejected. How far is too far is learned for every
centroid and length of text, from labelled texts that were not fitted and from pieces
of them: a short text has few n-grams and is never close to an average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.llm.tokens import portions, texts_in

UNDETERMINED = "und"
DIMENSIONS = 8192
LETTER = regex.compile(r"\p{L}")
#: Lengths, in characters, of the pieces that show how close short texts come.
PIECES = (16, 64, 256, 1024)
#: Texts of one length class have up to twice as many distinct n-grams as its shortest; there are so many classes.
LENGTHS = 8
#: A text is rejected if it is this much less alike than the least alike texts seen.
MARGIN = 0.6

#: Bytes as features see them: A to Z in lower case, other ASCII than letters as space.
LETTERS = np.full(256, 0x20, np.uint32)
LETTERS[0x61:0x7B] = LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS[0x80:] = np.arange(0x80, 0x100)


def ngram_counts(raw: list[bytes]) -> np.ndarray:
    """Counts of hashed n-grams, one row of ``DIMENSIONS`` per text."""
    out = np.zeros((len(raw), DIMENSIONS), np.float32)
    for row, text in enumerate(raw):
        for start in range(0, len(text), 1 << 18):
            x = LETTERS[np.frombuffer(b" " + text[start : start + (1 << 18) + 3] + b" ", np.uint8)]
            pair = x[:-1] << 8 | x[1:]
            triple = pair[:-1] << 8 | x[2:]
            grams = [pair, triple, (triple[:-1] << 8 | x[3:]) ^ np.uint32(0x5BD1E995)]
            code = np.concatenate([g[pair[: len(g)] != 0x2020] for g in grams])
            bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
            out[row] += np.bincount(bucket, minlength=DIMENSIONS)
    return out


def packed(values: np.ndarray) -> list[bytes]:
    """Each row as one bit per number, set where it isn't 0, and then those numbers as 16-bit floats."""
    return [np.packbits(row > 0).tobytes() + row[row > 0].astype(np.float16).tobytes() for row in values]


def unpacked(rows: list[bytes]) -> np.ndarray:
    out = np.zeros((len(rows), DIMENSIONS), np.float32)
    for values, row in zip(out, rows):
        values[_places(row)] = np.frombuffer(row, np.float16, offset=DIMENSIONS // 8)
    return out


def _places(row: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(row, np.uint8, DIMENSIONS // 8)).astype(bool)


def length_classes(counts: np.ndarray) -> np.ndarray:
    """Class of each text's length, by its distinct n-grams, so that repeating words lengthens nothing; -1 under about eight letters."""
    return np.clip(np.floor(np.log2(np.count_nonzero(counts, axis=1) / 24 + 1e-9)), -1, LENGTHS - 1).astype(int)


def rejection_limits(cosines: np.ndarray, nearest: np.ndarray, lengths: np.ndarray, centroids: int) -> np.ndarray:
    """Smallest cosine that each centroid accepts, per length class; 0 for the shortest texts, which come last.

    A centroid that was nearest to few texts of a length takes the limit of all centroids.
    Cosines grow with length, so longer texts than were seen take the limit below theirs.
    """
    limits = np.zeros((centroids, LENGTHS + 1))
    for size in range(LENGTHS):
        every = cosines[lengths == size]
        for c in range(centroids):
            own = cosines[(lengths == size) & (nearest == c)]
            own = own if len(own) >= 20 else every
            limits[c, size] = max(0.0, MARGIN * min(own.min(), own.mean() - 2 * own.std())) if len(own) else limits[c, size - 1]
    return limits


def _unit(x: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, norm, out=np.zeros_like(x), where=norm > 0)


def _clusters(x: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """Spherical k-means: unit centroids; starts from far-apart rows and runs until no row moves."""
    centres = x[[int(np.argmax(x @ x.mean(0)))]]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[int(np.argmin((x @ centres.T).max(1)))]])
    before = None
    while True:
        own = (x @ centres.T).argmax(1)
        if before is not None and (own == before).all():
            return centres
        before = own
        centres = _unit(np.vstack([x[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))]))


def learn(sample: pa.Table, centroids: int) -> pa.RecordBatch | None:
    """The weights (under a null language), then every language's centroids with their limits; None without any n-gram.

    ``sample`` has a row for each text: its key ``k``, language ``l``, whether it is
    ``fitted``, and ``x``, the logarithms of its counts as ``packed`` writes them. They stay
    packed but for the fitted texts of one language, or a few others, at a time.
    """
    sample = sample.take(np.argsort(sample.column("k").to_numpy(), kind="stable"))
    texts: dict[tuple[str, bool], list[bytes]] = {}
    for name, fitted, x in zip(*(sample.column(c).to_pylist() for c in ("l", "fitted", "x"))):
        texts.setdefault((name, fitted), []).append(x)
    languages = sorted({name for name, _ in texts})

    seen_in, n_fitted = np.zeros(DIMENSIONS, int), 0
    for own in (texts.get((name, True), []) for name in languages):
        n_fitted += len(own)
        for x in own:
            seen_in += _places(x)
    idf = (np.log((1 + n_fitted) / (1 + seen_in)) + 1).astype(np.float32)

    rows, seen = [], []
    for name in languages:
        own = [x for x in texts.get((name, True), []) if len(x) > DIMENSIONS // 8]
        vectors = np.empty((len(own), DIMENSIONS), np.float32)
        for start in range(0, len(own), 64):
            vectors[start : start + 64] = _unit(unpacked(own[start : start + 64]) * idf)
        rows += [(name, c) for c in _clusters(vectors, centroids)] if len(own) else []
    if not rows:
        return None
    centres, owners = np.array([c for _, c in rows]), np.array([name for name, _ in rows])
    for name in languages:
        for part in portions(texts.get((name, False), []), 64):
            other = unpacked(part)
            cosines = _unit(other * idf) @ centres.T
            nearest = cosines.argmax(1)
            seen.append(np.array([cosines.max(1), nearest, length_classes(other)])[:, owners[nearest] == name])
    limits = rejection_limits(*np.concatenate([np.empty((3, 0)), *seen], axis=1), len(rows))
    return pa.RecordBatch.from_pydict({
        "l": pa.array([None, *owners.tolist()], pa.string()),
        "x": [v.astype(np.float32).tobytes() for v in (idf, *centres)],
        "limits": [[], *limits.tolist()],
    })


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    limits: np.ndarray

    @classmethod
    def unknowing(cls) -> LanguageModel:
        return cls((), np.ones(DIMENSIONS, np.float32), np.zeros((1, DIMENSIONS), np.float32), np.zeros(1, int), np.zeros((1, LENGTHS + 1)))

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf
        return _unit(weights)

    def predict(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, cosine of the nearest centroid and whether that is too far, per text."""
        counts = ngram_counts(raw)
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(1)
        score = cosines[np.arange(len(raw)), best].clip(0, 1)
        return self.owners[best], score, score < self.limits[best, length_classes(counts)]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_per_language: int = 400, centroids: int = 4) -> LanguageModel:
    """Learn centroids from labelled texts, and how far from them a text may be.

    ``sample_per_language`` bounds the rows that are used: about so many texts of
    each language, chosen by a hash of ``key``, whole. Three quarters are fitted, the
    rest set the limits. Rows without text, letter or language teach nothing. Without any
    labelled text the model knows no language and every prediction is ``und``.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("t IS NOT NULL AND l IS NOT NULL")
    sizes = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel.unknowing()
    resolution = 1 << 30
    bound = F.create_map(*[F.lit(x) for name in languages for x in (name, min(resolution, resolution * sample_per_language // sizes[name]))])
    sampled = rows.where(F.pmod(F.xxhash64("k"), F.lit(resolution)) < bound[F.col("l")])

    @F.arrow_udf("binary")
    def counted(column: pa.Array) -> pa.Array:
        out = [x for part in portions(texts_in(column), 64) for x in packed(np.log1p(ngram_counts(part)))]
        return pa.array(out, pa.binary())

    def clustered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if len(b)]
        learned = learn(pa.Table.from_batches(found), centroids) if found else None
        if learned:
            yield learned

    # The sample is bounded, so one task fits it; only centroids reach Spark's driver.
    fitted = F.pmod(F.xxhash64("k", F.lit("fitted")), F.lit(4)) > 0
    pieces = F.when(fitted, F.array("t")).otherwise(F.array("t", *[F.left("t", F.lit(n)) for n in PIECES]))
    texts = sampled.select(F.xxhash64("k").alias("k"), "l", fitted.alias("fitted"), F.explode(pieces).alias("t"))
    found = texts.select("k", "l", "fitted", counted("t").alias("x")).repartition(1).mapInArrow(clustered, "l string, x binary, limits array<double>").toArrow()
    if not len(found):
        return LanguageModel.unknowing()
    vectors = np.frombuffer(b"".join(found.column("x").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    owners = [languages.index(name) for name in found.column("l").to_pylist()[1:]]
    return LanguageModel(languages, vectors[0], vectors[1:], np.array(owners), np.array(found.column("limits").to_pylist()[1:]))


def language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for whole texts.

    A null text, or one without a letter, is ``und`` with score 0 and rejected. Any
    other text gets a learned language, and is rejected if it is farther from the nearest
    centroid than texts of its length are.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predicted(column: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for part in portions(texts_in(column), 64):
            for text, own, score, far in zip(part, *model.predict(part)):
                known = bool(model.languages) and LETTER.search(text.decode("utf-8", "replace")) is not None
                names.append(model.languages[own] if known else UNDETERMINED)
                scores.append(float(score) if known else 0.0)
                rejected.append(bool(far) or not known)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang_pred", "score", "rejected"])

    return predicted(text)


def holdout_remainder(key: str | Column, folds: int) -> Column:
    """crc32 of the key written as text, modulo ``folds``: a stable split into folds."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def predict_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out.

    One row per document: doc_id, held_out, lang_pred, score and rejected.
    """
    held_out = holdout_remainder("doc_id", 3) == 1
    model = fit(documents.where(~F.coalesce(held_out, F.lit(False))))
    found = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language(model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
