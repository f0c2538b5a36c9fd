"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A document is the set of its distinct five-word shingles. Its signature holds 52
MinHash symbols of 15 bits, in 13 chunks of four, each chunk one long. Documents that
differ in at most 25 symbols agree, by pigeonhole, in some chunk but for one symbol at
most, so every chunk is indexed four times, each time without one of its symbols, and
all pairs up to that distance are found. At the similarity threshold of 0.75 two
documents differ in 13 symbols on average, and in more than 25 with a probability of
about 0.0001. Every link is confirmed on the full sets.

Only connectivity is asked for, so pairs inside a group are never listed: members of
an index bucket are first compared with the bucket's least document, and then only
pairs that share a bucket but not yet a component are compared.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.functions.components import connected_components
from pathlens.llm.tokens import BASE, mix, owners, portions, texts_in, texts_of, windows, within, word_hashes
from pathlens.session import checkpoint_dir

SHINGLE_WORDS = 5
CHUNKS, SYMBOLS, BITS = 13, 4, 15
#: Similarity, in hundredths, from which documents are linked.
MIN_SIMILARITY = 75
#: Signature distance up to which the index finds every pair: more would be needed for two errors in each chunk.
MAX_DISTANCE = 2 * CHUNKS - 1

#: Bits of the parity sketch of a shingle set.
SKETCH_BITS = 1024

FACTORS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
LANES = [lane * BITS for lane in range(SYMBOLS)]
LOW_BITS = sum(((1 << (BITS - 1)) - 1) << s for s in LANES)
HIGH_BIT = sum(1 << (BITS - 1 + s) for s in LANES)


def shingle_sets(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.

    A text with fewer words than a shingle has one: all its words.
    """
    words, first = word_hashes(texts_of(raw))
    shingles, start = windows(words, first, SHINGLE_WORDS)
    owner = owners(start, first)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        has = first[short] + k < first[short + 1]
        whole[has] = mix(whole[has] * BASE + words[first[short[has]] + k])
    shingles, owner = np.concatenate([shingles, whole]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(raw) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The chunks of each text's signature; zero for an empty set."""
    chunks = np.zeros((len(bounds) - 1, CHUNKS), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k, factor in enumerate(FACTORS):
            symbol = mix(np.minimum.reduceat(shingles * factor, bounds[full]))
            chunks[full, k // SYMBOLS] |= (symbol & np.uint64((1 << BITS) - 1)) << np.uint64(LANES[k % SYMBOLS])
    return chunks


def parity_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One bit per hash value modulo ``SKETCH_BITS``: whether an odd number of shingles has it.

    Two sketches never differ in more bits than the sets do in shingles.
    """
    n = len(bounds) - 1
    cell = np.repeat(np.arange(n), np.diff(bounds)) * SKETCH_BITS + (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(cell, minlength=n * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(n, SKETCH_BITS), axis=1).view(np.uint64)


PRINT = T.StructType([T.StructField(n, T.LongType()) for n in ("n_shingles", "set_a", "set_b")] + [T.StructField(n, T.ArrayType(T.LongType())) for n in ("signature", "sketch")])


@F.arrow_udf(PRINT)
def fingerprint(column: pa.Array) -> pa.Array:
    """Size, 128-bit identity and signature of each whole text's shingle set."""
    rows = []
    for part in portions(texts_in(column)):
        shingles, bounds = shingle_sets(part)
        total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (shingles, mix(shingles + BASE))]
        rows.append((np.diff(bounds), *[t[bounds[1:]] - t[bounds[:-1]] for t in total], signatures(shingles, bounds).ravel(), parity_sketches(shingles, bounds).ravel()))
    columns = [np.concatenate(x).astype(np.uint64).view(np.int64) for x in zip(*rows)] or [np.empty(0, np.int64)] * 5
    arrays = [pa.array(x) for x in columns[:3]]
    for flat, length in zip(columns[3:], (CHUNKS, SKETCH_BITS // 64)):
        arrays.append(pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, length, dtype=np.int32)), pa.array(flat)))
    return pa.StructArray.from_arrays(arrays, ["n_shingles", "set_a", "set_b", "signature", "sketch"])


def similar(raw_a: list[bytes], raw_b: list[bytes]) -> np.ndarray:
    """Whether the shingle sets of each pair overlap by the threshold or more."""
    (a, in_a), (b, in_b) = shingle_sets(raw_a), shingle_sets(raw_b)
    size = np.diff(in_a) + np.diff(in_b)
    owner = np.concatenate([np.repeat(np.arange(len(raw_a)), np.diff(x)) for x in (in_a, in_b)])
    tagged = within(np.concatenate([a, b]), owner)
    order = np.argsort(tagged, kind="stable")
    same = order[1:][tagged[order][1:] == tagged[order][:-1]]
    common = np.bincount(owner[same], minlength=len(raw_a))
    return (common > 0) & (100 * common >= MIN_SIMILARITY * (size - common))


@F.arrow_udf(T.BooleanType())
def texts_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = portions(zip(texts_in(a), texts_in(b)), size_of=lambda pair: len(pair[0]) + len(pair[1]))
    return pa.array(np.concatenate([np.empty(0, bool), *[similar(*map(list, zip(*part))) for part in pairs]]))


def _index_keys() -> Column:
    """One key for each chunk and each symbol left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        for lane, shift in enumerate(LANES):
            rest = ~(((1 << BITS) - 1) << shift)
            keys.append(F.xxhash64(F.lit(chunk * SYMBOLS + lane), F.col("signature")[chunk].bitwiseAND(F.lit(rest))))
    return F.explode(F.array(*keys))


def _distance(a: str, b: str) -> Column:
    """In how many symbols two signatures differ."""
    out = F.lit(0)
    for chunk in range(CHUNKS):
        x = F.col(a)[chunk].bitwiseXOR(F.col(b)[chunk])
        out = out + F.bit_count((x.bitwiseAND(F.lit(LOW_BITS)) + F.lit(LOW_BITS)).bitwiseOR(x).bitwiseAND(F.lit(HIGH_BIT)))
    return out


def _may_link(a: str, b: str) -> Column:
    """Whether two rows of sets can be similar by size, by sketch and by signature."""
    size, other = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    unlike = F.lit(0)
    for word in range(SKETCH_BITS // 64):
        unlike = unlike + F.bit_count(F.col(f"{a}.sketch")[word].bitwiseXOR(F.col(f"{b}.sketch")[word]))
    # Sets of similarity s differ in (1 - s) / (1 + s) of their sizes' sum at most.
    return (
        (100 * F.least(size, other) >= MIN_SIMILARITY * F.greatest(size, other))
        & ((100 + MIN_SIMILARITY) * unlike <= (100 - MIN_SIMILARITY) * (size + other))
        & (_distance(f"{a}.signature", f"{b}.signature") <= MAX_DISTANCE)
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that may link and whose shingle sets are similar."""
    traits = F.struct("n_shingles", "signature", "sketch")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), traits.alias(f"set_{side}")), side)
    # Written, their size is known: Spark then picks the texts they need without shuffling all, if they are few.
    table = f"{checkpoint_dir(pairs.sparkSession)}/pairs-{uuid.uuid4()}"
    pairs.where(_may_link("set_a", "set_b")).select("a", "b").write.parquet(table)
    near = given = pairs.sparkSession.read.parquet(table)
    for side in ("a", "b"):
        needed = texts.join(given.select(F.col(side).alias("id")), "id", "left_semi")
        near = near.join(needed.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return near.where(texts_similar("text_a", "text_b")).select("a", "b")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near duplicates that each document belongs to.

    One row per row of ``documents``: the key, ``n_shingles`` (size of its set),
    ``component_id`` (smallest key reachable over links, itself included) and
    ``kept`` (true for that smallest one). Words are compared with A to Z in lower
    case. A null or wordless text has an empty set and no link. Keys are unique.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = texts.select("id", fingerprint("text").alias("f")).select("id", "f.*").checkpoint()
    # Equal sets are one: their least document stands for them from here on.
    same = ["n_shingles", "set_a", "set_b"]
    sets = prints.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")).checkpoint()

    keyed = sets.select("id", _index_keys().alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").drop("last")
    buckets = keyed.join(shared, "bucket").checkpoint()
    stars = _confirmed(buckets.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct(), sets, texts)
    first = connected_components(stars).checkpoint()

    # What is left: pairs of one bucket in different components. Members of the bucket's main component need no comparison among themselves.
    placed = buckets.join(first.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    split = (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
        .where("parts > 1").drop("parts")
    )
    open_buckets = placed.join(split, "bucket").join(sets.select("id", "n_shingles", "signature", "sketch"), "id")
    one, other = open_buckets.where("component <> main").alias("x"), open_buckets.alias("y")
    pairs = one.join(
        other,
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
        & _may_link("x", "y"),
    ).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    more = _confirmed(pairs, sets, texts)

    component = connected_components(first.select("node", "component").union(more))
    found = sets.select(*same, F.col("id").alias("node")).join(component, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return (
        prints.select("id", *same).join(found, same, "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )
