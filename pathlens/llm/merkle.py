"""Merkle manifest of a dataset: a root digest, and a proof of membership for every row.

Each group of rows has a tree whose leaves ascend by id. A leaf's place is its id's rank
in the group, read from bitmaps instead of a sort: one 64-bit word per 64 ids, kept only
where ids exist, under directories of popcounts for every 16 further bits of the id. No
step holds more than 65,536 entries of a group, however the ids are spread.

Leaves are then dealt into arrays of consecutive slots, which are reduced ten levels at
a time; the nodes that remain are dealt and reduced again until one is left.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.session import checkpoint_dir

#: Levels that one slot array covers.
LEVELS = 10
NO_ID = -(1 << 63)
STEPS = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded_fields(columns: list[str | Column]) -> Column:
    """The values joined without ambiguity: ``-`` for null, else length in UTF-8 bytes, colon, value."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.concat(*parts)


def ranks_in_group(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Per group and word of 64 ids: the bitmap of ids that occur, and how many smaller ids the group has.

    Columns: the group, ``word`` (id without its last six bits), ``bits``, ``before``.
    """
    bit = F.expr(f"shiftleft(1L, cast({key} & 63 AS int))")
    words = rows.groupBy(group, F.shiftright(key, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).checkpoint()

    def places(counts: DataFrame, unit: str, parent: Column) -> DataFrame:
        earlier = Window.partitionBy(group, "parent").orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("parent", parent).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    # Each directory counts within its parent; the sum over all of them is the rank.
    level = places(words.select(group, "word", F.bit_count("bits").cast("long").alias("n")), "word", F.shiftright("word", 10))
    found = level.select(group, "word", "parent", "before")
    for parent in (F.shiftright("unit", 16), F.shiftright("unit", 16), F.lit(0).cast("long")):
        counts = level.groupBy(group, F.col("parent").alias("unit")).agg(F.sum("n").alias("n"))
        level = places(counts, "unit", parent)
        above = level.select(group, F.col("unit").alias("parent"), F.col("parent").alias("next"), F.col("before").alias("more"))
        found = _joined(found, above, group, "parent").select(group, "word", F.col("next").alias("parent"), (F.col("before") + F.col("more")).alias("before"))
    return _joined(words, found.drop("parent"), group, "word")


def _joined(left: DataFrame, right: DataFrame, group: str, key: str) -> DataFrame:
    """Inner join on group and key, groups that are null included."""
    right = right.select(*[F.col(c).alias(f"_{c}") if c in (group, key) else F.col(c) for c in right.columns])
    return left.join(right, F.col(group).eqNullSafe(F.col(f"_{group}")) & (F.col(key) == F.col(f"_{key}"))).drop(f"_{group}", f"_{key}")


def reduced(leaves: list[str], levels: int) -> list[list[str]]:
    """The given nodes and each level above them; two neighbours make a node, a last single one makes its own."""
    rows = [leaves]
    for _ in range(levels):
        last = rows[-1]
        rows.append([digest("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return rows


def path_up(rows: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """The siblings to the left and right of a node on its way up; empty where there is none."""
    path = []
    for row in rows[:-1]:
        left = row[slot - 1] if slot % 2 else ""
        right = row[slot + 1] if not slot % 2 and slot + 1 < len(row) else ""
        path.append((left, right))
        slot //= 2
    return path


def _levels(size: Column) -> Column:
    """Levels above ``size`` leaves until one node is left."""
    return F.length(F.bin(size - 1)) - F.when(size == 1, 1).otherwise(0)


def _paths(nodes: DataFrame) -> DataFrame:
    """Way up of every node of some trees: ``tree``, ``node``, ``path`` (STEPS) and ``root``.

    ``nodes`` has ``tree``, ``node`` (its place, from 0), ``digest`` and ``levels`` above it.
    """

    @F.udf(f"array<struct<node: long, path: {STEPS}, top: string>>")
    def climb(slots: list, levels: int) -> list:
        rows = reduced([s.digest for s in slots], min(levels, LEVELS))
        return [(s.node, path_up(rows, i), rows[-1][0]) for i, s in enumerate(slots)]

    slots = nodes.groupBy("tree", F.shiftright("node", LEVELS).alias("block"), "levels").agg(F.array_sort(F.collect_list(F.struct("node", "digest"))).alias("slots"))
    found = slots.select("tree", "block", "levels", F.inline(climb("slots", "levels"))).checkpoint()
    if found.where(F.col("levels") > LEVELS).isEmpty():
        return found.select("tree", "node", "path", F.col("top").alias("root"))
    tops = found.where(F.col("node") == F.shiftleft("block", LEVELS)).select("tree", F.col("block").alias("node"), F.col("top").alias("digest"), F.greatest(F.col("levels") - LEVELS, F.lit(0)).alias("levels"))
    above = _paths(tops).select("tree", F.col("node").alias("block"), F.col("path").alias("more"), "root")
    return found.join(above, ["tree", "block"]).select("tree", "node", F.concat("path", "more").alias("path"), "root")


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """Leaf, roots and proof of every row, and whether its claimed leaf is the one in the tree.

    The rows of each ``group`` (null is one) form a tree by ascending ``key``; the trees'
    roots, ordered by group (null first, then bytewise), form the last tree. ``leaf`` and
    ``claimed`` give the digest that is stored and the one to verify (by default the same).

    One row per row: the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of
    all siblings on the way up), ``folded_root`` (root that follows from the claimed leaf
    and the siblings) and ``verified``. A null key stands before all others. If rows of a
    group share a key, the least of their leaves is in the tree, and the others fail. An
    empty table has no row. There is one row per group where trees are joined, so groups
    are meant to be classes such as languages.
    """
    checkpoint_dir(rows.sparkSession)
    leaves = rows.select(F.col(key).alias("id"), F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("place"), F.col(group).alias("of"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed")).checkpoint()
    words = ranks_in_group(leaves, "of", "place")
    sizes = words.groupBy("of").agg(F.sum(F.bit_count("bits")).alias("size")).withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("of"))) - 1).checkpoint()
    words = words.join(sizes.withColumnRenamed("of", "_of"), F.col("of").eqNullSafe(F.col("_of"))).drop("_of")
    smaller = F.expr("bit_count(bits & ~shiftleft(-1L, cast(place & 63 AS int)))")
    placed = _joined(leaves.withColumn("word", F.shiftright("place", 6)), words, "of", "word").withColumn("slot", F.col("before") + smaller)
    slots = (
        placed.groupBy("tree", F.shiftright("slot", LEVELS).alias("node"), _levels(F.col("size")).alias("levels"))
        .agg(F.array_sort(F.collect_list(F.struct("slot", "leaf", "id", "claimed"))).alias("rows"))
        .checkpoint()
    )

    def tree_rows(rows: list, levels: int) -> list[list[str]]:
        first = {r.slot: r.leaf for r in reversed(rows)}
        return reduced([first[s] for s in sorted(first)], min(levels, LEVELS))

    @F.udf("string")
    def top(rows: list, levels: int) -> str:
        return tree_rows(rows, levels)[-1][0]

    @F.udf("array<struct<id: long, leaf: string, proof_sha256: string, folded_root: string>>")
    def prove(rows: list, levels: int, more: list) -> list:
        tree, above = tree_rows(rows, levels), [tuple(step) for step in more]
        out = []
        for r in rows:
            path = path_up(tree, r.slot % (1 << LEVELS)) + above
            folded = r.claimed
            for left, right in path:
                folded = digest(left + folded + right)
            out.append((r.id, r.leaf, digest("".join(left + right for left, right in path)), folded))
        return out

    left = F.greatest(F.col("levels") - LEVELS, F.lit(0))
    subtrees = _paths(slots.select("tree", "node", top("rows", "levels").alias("digest"), left.alias("levels"))).withColumnRenamed("root", "subroot")
    count = sizes.count()
    roots = subtrees.where("node = 0").select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("node"), F.col("subroot").alias("digest"), F.lit(max(count - 1, 0).bit_length()).alias("levels"))
    whole = _paths(roots).select(F.col("node").cast("int").alias("tree"), F.col("path").alias("last"), "root")
    ways = subtrees.join(whole, "tree").select("tree", "node", F.concat("path", "last").alias("more"), "subroot", "root")
    proved = slots.join(ways, ["tree", "node"]).select("subroot", "root", F.inline(prove("rows", "levels", "more")))
    return proved.select(F.col("id").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
