"""Near-duplicate vectors by search in a robust-pruned neighbour graph.

Vectors of one label are clustered. Every vector joins its two nearest clusters, a
graph is built on each of these overlapping shards, and the adjacency lists of a
vector are united. Each vector is then searched for in every cluster that can be
home to a neighbour: a greedy search from the cluster's medoid, which widens to
everything in range once it gets there. Links are verified in double precision, and
a sample of vectors is compared with all rows to measure the recall.

A pair in range is counted where it is found and never listed: a task returns counts
and, for the components, one link per vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.functions.components import connected_components
from pathlens.session import checkpoint_dir

#: Rows of a graph or a set of queries that one task holds.
BLOCK_ROWS = 2048
#: Vectors that the clusters are fitted on, at most.
SAMPLE_ROWS = 20_000
DEGREE, CANDIDATES, BEAM, STEP = 24, 48, 64, 8


@dataclass(frozen=True)
class Clusters:
    """Unit centroids of each label that is large enough to be split."""

    by_label: dict[int, np.ndarray]

    def cosines(self, label: int, x: np.ndarray) -> np.ndarray:
        centres = self.by_label.get(label)
        return np.ones((len(x), 1)) if centres is None or centres.shape[1] != x.shape[1] else x @ centres.T


def fit_clusters(vectors: DataFrame) -> Clusters:
    """Spherical k-means of each label on a bounded sample; a cluster has about half a block."""
    sizes = {r["label"]: r["n"] for r in vectors.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS // 2).collect()}
    share = min(1.0, SAMPLE_ROWS / max(1, sum(sizes.values())))
    resolution = 1 << 30
    sample = vectors.where(F.col("label").isin(list(sizes)) & (F.pmod(F.xxhash64("id"), F.lit(resolution)) < int(share * resolution))).select("label", "x").toPandas()
    found = {}
    for label, own in sample.groupby("label"):
        width = own["x"].str.len().mode()[0]
        x = np.array([v for v in own["x"] if len(v) == width])
        centres = x[: min(len(x), math.ceil(2 * sizes[label] / BLOCK_ROWS))]
        for _ in range(10):
            near = (x @ centres.T).argmax(1)
            sums = np.array([x[near == c].sum(0) if (near == c).any() else centres[c] for c in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        found[int(label)] = centres
    return Clusters(found)


def robust_pruned(x: np.ndarray, slack: float = 1.2) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each row (-1: none).

    Of a row's nearest candidates the closest is taken again and again; each time
    those go that lie nearer to it, by the factor ``slack``, than to the row.
    """
    n, width = len(x), min(CANDIDATES, len(x) - 1)
    out = np.full((n, DEGREE), -1)
    for start in range(0, n, 256) if width else ():
        sims = x[start : start + 256] @ x.T
        rows = np.arange(len(sims))
        sims[rows, start + rows] = -2
        near = np.argpartition(-sims, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), axis=1), 1)
        away = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(sims, near, 1)))
        among = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("rid,rjd->rij", x[near], x[near])))
        alive = np.ones(near.shape, bool)
        for slot in range(DEGREE):
            first = alive.argmax(1)
            some = alive[rows, first]
            out[start + rows[some], slot] = near[rows, first][some]
            alive &= slack * among[rows, first] > away
            alive[rows, first] = False
    return out


def _ways_back(near: np.ndarray) -> np.ndarray:
    """Entries that make every row reachable from the rows it lists.

    Rows that list the same neighbour form a chain: the neighbour lists the first of
    them, and each of them the next.
    """
    out = np.full((len(near), 2 * near.shape[1]), -1)
    for slot, target in enumerate(near.T):
        order = np.argsort(target, kind="stable")
        order = order[target[order] >= 0]
        first = np.ones(len(order), bool)
        first[1:] = target[order][1:] != target[order][:-1]
        out[target[order[first]], 2 * slot] = order[first]
        follows = np.flatnonzero(~first)
        out[order[follows - 1], 2 * slot + 1] = order[follows]
    return out


def search(x: np.ndarray, lists: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with a cosine of ``threshold`` or more, found over the graph.

    All queries walk together from the medoid. A query keeps its ``BEAM`` nearest rows
    and visits ``STEP`` new ones at a time until all are visited; then it follows the
    lists of every row in a slightly wider range until no further row turns up there.
    """
    wider = 2 * threshold - 1
    n, q = len(x), len(queries)
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True  # list entry -1
    medoid = int((x @ x.mean(0)).argmax())
    beam = np.full((q, BEAM), n)
    near = np.full((q, BEAM), -3.0)
    done = np.ones((q, BEAM), bool)
    beam[:, 0], near[:, 0], done[:, 0], seen[:, medoid] = medoid, queries @ x[medoid], False, True
    hits = [np.flatnonzero(near[:, 0] >= wider) * n + medoid]
    active = np.arange(q)
    while len(active):
        rows = np.arange(len(active))[:, None]
        order = np.argsort(np.where(done[active], 9, -near[active]), axis=1)[:, :STEP]
        nodes = np.where(done[active][rows, order], n, beam[active][rows, order])
        done[active[:, None], order] = True
        following = lists[nodes].reshape(len(active), -1)
        following = np.sort(np.where(seen[active[:, None], following], n, following), axis=1)
        following[:, 1:][following[:, 1:] == following[:, :-1]] = n
        seen[active[:, None], following] = True
        who, slot = np.nonzero(following < n)
        sims = np.full(following.shape, -3.0)
        sims[who, slot] = np.einsum("kd,kd->k", queries[active[who]], x[following[who, slot]])
        good = np.nonzero(sims >= wider)
        hits.append(active[good[0]] * n + following[good])
        all_near, all_nodes = np.hstack([near[active], sims]), np.hstack([beam[active], following])
        all_done = np.hstack([done[active], sims < -2])
        best = np.argpartition(-all_near, BEAM - 1, axis=1)[:, :BEAM]
        near[active], beam[active], done[active] = all_near[rows, best], all_nodes[rows, best], all_done[rows, best]
        active = active[~done[active].all(1)]
    found = fresh = np.unique(np.concatenate(hits))
    while len(fresh):
        who, node = np.divmod(fresh, n)
        pairs = np.unique((who[:, None] * (n + 1) + lists[node]).ravel())
        who, node = np.divmod(pairs, n + 1)
        new = ~seen[who, node]
        who, node = who[new], node[new]
        seen[who, node] = True
        inside = np.concatenate([np.einsum("kd,kd->k", queries[who[i : i + 65536]], x[node[i : i + 65536]]) >= wider for i in range(0, len(who), 65536)] or [np.empty(0, bool)])
        fresh = who[inside] * n + node[inside]
        found = np.concatenate([found, fresh])
    who, node = np.divmod(found, n)
    linked = np.concatenate([np.einsum("kd,kd->k", queries[who[i : i + 65536]], x[node[i : i + 65536]]) >= threshold for i in range(0, len(who), 65536)] or [np.empty(0, bool)])
    return who[linked], node[linked]


def _least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return low


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def unit_vector(column: pa.Array) -> pa.Array:
    """The vector scaled to length 1; null if it is null, zero or not finite throughout."""
    out = []
    for v in column:
        x = np.array(v.as_py() if v.is_valid else [], dtype=np.float64)
        with np.errstate(all="ignore"):
            largest = np.abs(x).max() if len(x) else 0.0
            good = np.isfinite(x).all() and largest > 0
            out.append((x / largest) / np.linalg.norm(x / largest) if good else None)
    return pa.array(out, pa.list_(pa.float64()))


def _routed(clusters: Clusters, margin: float) -> Column:
    """Clusters of a vector, nearest first: its home, then those within ``margin`` of its cosine."""

    @F.arrow_udf("array<int>")
    def route(labels: pa.Array, column: pa.Array) -> pa.Array:
        out: list[list[int]] = []
        for label, v in zip(labels.to_pylist(), column):
            cosines = clusters.cosines(label, np.array(v.as_py())[None])[0]
            order = np.argsort(-cosines, kind="stable")
            out.append([int(c) for i, c in enumerate(order) if i < 2 or cosines[c] >= cosines[order[0]] - margin])
        return pa.array(out, pa.list_(pa.int32()))

    return route("label", "x")


def _every(count: str) -> Column:
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _links(vectors: DataFrame, clusters: Clusters, threshold: float, margin: float) -> DataFrame:
    """For each (id, other) one row with the number of neighbours found: other is linked, directly or not."""
    routed = vectors.withColumn("width", F.size("x")).withColumn("routes", _routed(clusters, margin)).checkpoint()
    cell = ["label", "width", "cluster"]

    def graph(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["id"].to_numpy()
        lists = robust_pruned(np.stack(shard["x"]).astype(np.float32))
        return pd.DataFrame({"id": ids, "near": [ids[own[own >= 0]] for own in lists]})

    # A shard larger than a block is dealt into several, each with a graph of its own.
    overlapping = routed.select("id", "x", "label", "width", F.explode(F.slice("routes", 1, 2)).alias("cluster"))
    parts = overlapping.groupBy(*cell).agg(F.ceil(F.count("*") / (2 * BLOCK_ROWS)).cast("int").alias("parts"))
    dealt = overlapping.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    adjacency = dealt.groupBy(*cell, "part").applyInPandas(graph, "id long, near array<long>")
    united = adjacency.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    home = routed.select("id", "x", "weight", "label", "width", F.col("routes")[0].alias("cluster"))
    guests = routed.select("id", "x", "label", "width", F.explode("routes").alias("cluster"))
    blocks = home.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("rows"))
    sides = blocks.join(guests.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asked")), cell)
    points = home.join(united, "id", "left").join(sides, cell).withColumn("row_block", F.pmod(F.xxhash64("id"), "rows").cast("int")).withColumn("asked_block", _every("asked"))
    queries = guests.join(sides, cell).withColumn("asked_block", F.pmod(F.xxhash64("id"), "asked").cast("int")).withColumn("row_block", _every("rows"))

    def searched(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"id": [], "other": [], "n": []})
        ids, x = own["id"].to_numpy(), np.stack(own["x"])
        at = pd.Series(np.arange(len(ids)), index=ids)
        lists = robust_pruned(x.astype(np.float32))  # joins parts that the shards' graphs leave apart here
        given = [at.reindex(near if near is not None else []).dropna().to_numpy(int)[: 3 * DEGREE] for near in own["near"]]
        lists = np.hstack([lists, np.full((len(ids), max(map(len, given), default=0)), -1)])
        for row, near in enumerate(given):
            lists[row, DEGREE : DEGREE + len(near)] = near
        lists = np.vstack([np.hstack([lists, _ways_back(lists[:, :4])]), np.full((1, lists.shape[1] + 8), -1)])
        lists[lists < 0] = len(ids)
        asked_ids, weight, rows = asked["id"].to_numpy(), own["weight"].to_numpy(), []
        for start in range(0, len(asked), 512):
            part = asked_ids[start : start + 512]
            who, node = search(x, lists, np.stack(asked["x"].iloc[start : start + 512]), threshold)
            linked = part[who] != ids[node]
            who, node = who[linked], node[linked]
            names, index = np.unique(np.concatenate([part[who], ids[node]]), return_inverse=True)
            low = names[_least_linked(len(names), index[: len(who)], index[len(who) :])]
            counts = pd.Series(weight[node]).groupby(part[who]).sum().reindex(names, fill_value=0)
            rows.append(pd.DataFrame({"id": names, "other": low, "n": counts.to_numpy()}))
        return pd.concat(rows)

    block = [*cell, "row_block", "asked_block"]
    queries = queries.select(*block, "id", "x").toDF(*block, "id", "x")  # own columns, since both sides stem from one table
    return points.groupBy(*block).cogroup(queries.groupBy(*block)).applyInPandas(searched, "id long, other long, n long")


def recall(vectors: DataFrame, counted: DataFrame, threshold: float, sample: int = 200) -> float:
    """Share of the links of up to about ``sample`` vectors, compared with all rows, that ``counted`` has."""
    total = vectors.count()
    asked = vectors.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int(min(1.0, sample / max(1, total)) * (1 << 30))).toPandas()
    groups = {key: (own["id"].to_numpy(), np.stack(own["x"])) for key, own in asked.groupby(["label", asked["x"].str.len()])}

    def compared(batches):
        for rows in batches:
            for key, own in rows.groupby(["label", rows["x"].str.len()]):
                if key in groups:
                    ids, x = groups[key]
                    near = (x @ np.stack(own["x"]).T >= threshold) & (ids[:, None] != own["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "n": near @ own["weight"].to_numpy()})

    truth = vectors.mapInPandas(compared, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    row = truth.join(counted.withColumnRenamed("n", "found"), "id", "left").agg(F.sum("n").alias("n"), F.sum("found").alias("found")).first()
    return 1.0 if not row["n"] else (row["found"] or 0) / row["n"]


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98, min_recall: float = 0.99) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of ``threshold`` or more.

    One row per row of ``embeddings`` (vec_id, embedding, label): vec_id, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id reachable) and
    ``kept`` (true for that one). Vectors without a label, or that are null, zero or
    not finite, link with nothing; vectors of unequal length don't either. If the
    audited recall is under ``min_recall``, the search is repeated over every cluster
    that can hold a neighbour by the triangle inequality; if that is not enough either,
    an error tells the recall.
    """
    checkpoint_dir(embeddings.sparkSession)
    usable = embeddings.where("label IS NOT NULL AND embedding IS NOT NULL").select("vec_id", "label", unit_vector("embedding").alias("x")).where("x IS NOT NULL")
    # Equal directions are one: they count with their number.
    same = usable.groupBy("label", "x").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")).checkpoint()
    clusters = fit_clusters(same)
    distance = math.sqrt(2 - 2 * threshold)
    for margin in (distance, 2 * distance):
        links = _links(same, clusters, threshold, margin).checkpoint()
        counted = links.groupBy("id").agg(F.sum("n").alias("n"))
        if (found_share := recall(same, counted, threshold)) >= min_recall:
            break
    else:
        raise ValueError(f"the search finds {found_share:.4f} of the links, less than {min_recall}")
    components = connected_components(links.select("id", "other"))
    found = same.join(counted, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "x", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    rows = usable.join(found, ["label", "x"]).select("vec_id", "n_links", "component_id")
    return (
        embeddings.select("vec_id").join(rows, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
