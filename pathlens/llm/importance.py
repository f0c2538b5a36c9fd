"""Resampling of documents towards a target distribution by importance weights.

Texts are bags of hashed word features. A document's weight sums, over its features,
how much likelier each feature's bucket is among the target texts than among all
documents. Gumbel noise drawn from the document's id turns the highest sums of weight
and noise into a sample without replacement, in proportion to the weights.

The cutoff of the sample is bracketed by a mergeable quantile sketch. Exact counts
outside the bracket prove that it holds the cutoff, or widen it; only the rows inside
are sorted to find it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.llm.tokens import texts_in
from pathlens.session import checkpoint_dir

#: A to Z are lower-cased first, so words hold a to z, digits and everything beyond ASCII.
WORD, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
#: Bytes of a text that are hashed at a time.
PART_BYTES = 1 << 22


def feature_buckets(text: bytes, max_words: int, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``max_words`` consecutive words of a text, in parts."""
    text = text.lower()
    words: list[bytes] = []
    at = 0
    while at < len(text):
        stop = min(at + PART_BYTES, len(text))
        if stop < len(text):  # cut between words
            gap = GAP.search(text, stop)
            stop = gap.start() if gap else len(text)
        carried = len(words)
        words += WORD.findall(text, at, stop)
        for n in range(1, max_words + 1):
            runs = words[max(0, carried - n + 1) :]
            grams = runs if n == 1 else map(b" ".join, zip(*(runs[k:] for k in range(n))))
            yield np.fromiter(map(zlib.crc32, grams), np.int64) % buckets
        words = words[max(0, len(words) - max_words + 1) :]
        at = stop


def bucket_counts(texts: DataFrame, text: str, max_words: int, buckets: int) -> DataFrame:
    """How many features of all texts lie in each bucket: ``bucket``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for one in texts_in(batch.column(0)):
                for found in feature_buckets(one, max_words, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, text: str = "text", max_words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the targets to that in the documents, rounded down.

    One number per bucket reaches Spark's driver.
    """
    both = bucket_counts(documents, text, max_words, buckets).withColumnRenamed("n", "s").join(
        bucket_counts(target, text, max_words, buckets).withColumnRenamed("n", "t"), "bucket", "full"
    )
    s, t = np.zeros(buckets), np.zeros(buckets)
    for row in both.collect():
        s[row.bucket], t[row.bucket] = row.s or 0, row.t or 0
    all_s, all_t = s.sum() + buckets, t.sum() + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def weighed(gains: np.ndarray, text: str | Column = "text", max_words: int = 1) -> Column:
    """Number of words and features of whole texts, and the sum of their gains; null texts have none."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(column: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(column)), np.int64)
        for i, one in enumerate(texts_in(column)):
            for k, found in enumerate(feature_buckets(one, max_words, len(gains))):
                rows[:, i] += len(found) if k % max_words == 0 else 0, len(found), gains[found].sum()
        return pa.StructArray.from_arrays([pa.array(r) for r in rows], ["n_words", "n_features", "weight"])

    return weigh(text)


def _noise(key: str, seed: int) -> Column:
    """1000 times a standard Gumbel draw that depends on the key and the seed alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def cutoff(scores: DataFrame, wanted: int, total: int, key: str, accuracy: int = 10_000) -> tuple[int, int] | None:
    """Score and key of the last of the ``wanted`` rows with the highest scores, ties to smaller keys.

    ``scores`` holds ``total`` rows. The bracket spans about 4 / ``accuracy`` of them.
    """
    if not wanted:
        return None
    slack = 2 / accuracy
    while True:
        share = 1 - wanted / total
        ends = [max(0.0, share - slack), min(1.0, share + slack)]
        low, high = scores.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        inside = F.col("score").between(low, high)
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < wanted <= above + within:
            break
        if slack >= 1:
            raise ValueError("the number of scores changed while the cutoff was searched")
        slack *= 4
    order = Window.orderBy(F.desc("score"), key)
    last = scores.where(inside).select("score", key, F.row_number().over(order).alias("place")).where(F.col("place") == wanted - above)
    return tuple(last.first()[:2])


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = 10_000, seed: int = 2024, key: str = "doc_id"
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, towards the target texts.

    One row per document: the key, ``n_features``, ``weight``, ``score`` (weight plus
    noise) and ``rank`` (1 for the highest score drawn; null if not drawn). Documents
    and targets are tables with a ``text``. Null and wordless texts have no feature and
    weight 0. Keys are unique and not null; of copies with one key all get the same
    score. An empty table gives an empty result. Drawn rows are ranked by a distributed
    sort, so the size of the sample is no limit.
    """
    checkpoint_dir(documents.sparkSession)
    gains = bucket_gains(documents, target, max_words=max_words, buckets=buckets)
    found = documents.select(key, weighed(gains, max_words=max_words).alias("w")).select(key, "w.*")
    scored = found.withColumn("score", F.col("weight") + _noise(key, seed)).checkpoint()
    eligible = scored.where(F.col("n_words") >= min_words).select("score", key)
    total = eligible.count()
    last = cutoff(eligible, percent * total // 100, total, key)
    columns = [key, "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, least = F.col("score"), F.lit(last[1])
    drawn = (F.col("n_words") >= min_words) & ((score > last[0]) | ((score == last[0]) & (F.col(key) <= least)))
    # Ids grow along the sorted partitions: the upper bits number the partition, the lower 33 the row in it.
    placed = scored.where(drawn).select(*columns).orderBy(F.desc("score"), key).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    row = F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(sizes), "part").select(*columns, (F.col("before") + row).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
