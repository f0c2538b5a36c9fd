"""Fast estimates for previews and monitoring: sketches, samples, bootstrap.

The distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog and the Greenwald-Khanna summary behind ``percentile_approx``),
which aggregate partially on every executor. The client sample keeps a fixed
share of clients by a hash of ``client_id``, so all tables of a client stay
together and reruns pick the same clients. The few clients with a large share of
all hits are always in it: missed or multiplied, one would spoil the estimate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.sources.readers import Inputs, union_hits
from pathlens.spec import DEFAULT_SPEC, FLAG_COLS, PG_LABELS, FunnelSpec

_SAMPLE_BUCKETS = 1_000_000
#: Share of all hits from which a client is counted in full instead of sampled.
HEAVY_SHARE = 0.001


def approx_daily_distinct_visitors(cohort: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct visitors and visits per day and arm (HyperLogLog sketches, near-exact for small counts)."""

    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(log_buckets)))

    return cohort.groupBy("dte", "variation").agg(distinct("visitor_id").alias("visitors"), distinct("visit_id").alias("visits"))


def heavy_visitors(inputs: Inputs, share: float = 0.005) -> DataFrame:
    """Visitor ids with at least ``share`` of all hits with a visitor id.

    Counts are partially aggregated per executor, so the shuffle carries one
    row per visitor and partition; the threshold is a scalar subquery over the
    same scan. Counts are exact, well inside any sketch's error.
    """
    hits = union_hits(inputs.hit_parts).where(F.col("visitor_id").isNotNull())
    n = hits.select(F.count(F.lit(1))).scalar()
    per_visitor = hits.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("hits"))
    return per_visitor.where(F.col("hits") >= n * F.lit(share))


def approx_median_balance_by_arm(cohort: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of balance over distinct cohort clients."""
    pop = cohort.where(F.col("bal").isNotNull()).select("client_id", "variation", "bal").distinct()
    q = F.percentile_approx("bal", [0.5, 0.9], accuracy)
    out = pop.groupBy("variation").agg(F.count(F.lit(1)).alias("clients"), q.alias("_q"))
    return out.select("variation", "clients", F.col("_q")[0].alias("median_bal"), F.col("_q")[1].alias("p90_bal"))


def heaviest_clients(inputs: Inputs, share: float = HEAVY_SHARE) -> list[int]:
    """Clients with at least ``share`` of all hits of known clients: never more than ``1 / share`` of them."""
    hits = union_hits(inputs.hit_parts).where(F.col("client_id").isNotNull())
    n = hits.select(F.count(F.lit(1))).scalar()
    per_client = hits.groupBy("client_id").agg(F.count(F.lit(1)).alias("hits"))
    return [r.client_id for r in per_client.where(F.col("hits") >= n * F.lit(share)).select("client_id").collect()]


def client_sample_filter(fraction: float, seed: int = 17) -> Column:
    """True for a stable ``fraction`` of client ids (hash-bucketed)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("client_id")), F.lit(_SAMPLE_BUCKETS))
    return F.col("client_id").isNotNull() & (bucket < F.lit(int(round(fraction * _SAMPLE_BUCKETS))))


def sample_inputs(inputs: Inputs, keep: Column) -> Inputs:
    """The rows of all four inputs whose client ``keep`` holds for."""
    return Inputs(
        hits_pt1=inputs.hits_pt1.where(keep),
        hits_pt2=inputs.hits_pt2.where(keep),
        split=inputs.split.where(keep),
        profiles=inputs.profiles.where(keep),
    )


def estimated_funnel(flags: DataFrame, certain: Column, fraction: float) -> DataFrame:
    """Period funnel of all clients, estimated from the visit-days of some.

    Clients for whom ``certain`` holds are all there and count once; each other one
    stands for ``1 / fraction`` clients. ``std_error`` is that of ``est_sum_sessions``,
    from the spread between sampled clients.
    """
    totals = flags.groupBy("variation", "client_id").agg(*[F.sum(f).alias(f) for f in FLAG_COLS])
    weight = F.when(certain, 1.0).otherwise(1.0 / fraction)
    spread = F.when(certain, 0.0).otherwise((1.0 - fraction) / fraction**2)
    arms = totals.groupBy("variation").agg(
        *[F.struct(F.sum(weight * F.col(f)).alias("est"), F.sqrt(F.sum(spread * F.col(f) * F.col(f))).alias("error"), F.sum(f).alias("seen")).alias(f) for f in FLAG_COLS]
    )
    steps = []
    for i, (label, flag) in enumerate(zip(PG_LABELS, FLAG_COLS)):
        steps.append(F.struct(
            F.lit(label).alias("pg"), F.col(f"{flag}.est").alias("est_sum_sessions"), F.col(f"{flag}.error").alias("std_error"),
            (F.col(f"{FLAG_COLS[i - 1]}.est") if i else F.lit(0.0)).alias("est_sum_sessions_prior_step"),
            F.col(f"{FLAG_COLS[0]}.est").alias("est_sum_sessions_startpg"), F.col(f"{flag}.seen").alias("sampled_sessions"),
        ))
    rows = arms.select("variation", F.inline(F.array(*steps)))
    return rows.where("sampled_sessions > 0").withColumn("sample_fraction", F.lit(fraction))


# Poisson(1) cumulative probabilities P(W <= k), k = 0..19, for bootstrap weights.
_POISSON1_CDF = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(20)])
_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix64(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK64
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK64
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK64
        return z ^ (z >> np.uint64(31))


def poisson_weights(client_ids: np.ndarray, replicates: np.ndarray, seed: int) -> np.ndarray:
    """Poisson(1) weight of each client in each replicate, a pure function of
    (seed, client, replicate), so a retried task draws the same weights."""
    with np.errstate(over="ignore"):
        key = (client_ids.astype(np.uint64)[:, None] * np.uint64(0x100000001B3)) ^ (
            replicates.astype(np.uint64)[None, :] + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        )
    u = (_splitmix64(_splitmix64(key)) >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, u, side="right").astype(np.float64)


_REPLICATE_SCHEMA = T.StructType(
    [
        T.StructField("replicate", T.IntegerType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("w", T.DoubleType()),
        T.StructField("wx", T.DoubleType()),
    ]
)


def _replicate_sums(replicates: int, seed: int, chunk: int = 200):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["client_id"].to_numpy()
            done = pdf["completed"].to_numpy().astype(np.float64)
            test = pdf["is_test"].to_numpy().astype(bool)
            for flag in (False, True):
                sel = test == flag
                yield pd.DataFrame(
                    {"replicate": np.array([-1], dtype=np.int32), "is_test": flag, "w": [float(sel.sum())], "wx": [done[sel].sum()]}
                )
            for lo in range(0, replicates, chunk):
                reps = np.arange(lo, min(lo + chunk, replicates))
                w = poisson_weights(ids, reps, seed)
                for flag in (False, True):
                    sel = test == flag
                    yield pd.DataFrame(
                        {
                            "replicate": reps.astype(np.int32),
                            "is_test": flag,
                            "w": w[sel].sum(axis=0),
                            "wx": (w[sel] * done[sel, None]).sum(axis=0),
                        }
                    )

    return run


def completion_lift_bootstrap(
    status: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, replicates: int = 1000, level: float = 0.95, seed: int = 7
) -> DataFrame:
    """Bootstrap interval of the client completion-rate lift (Test - Control).

    ``status`` holds one row per starter (client_id, variation, completed).
    Each replicate resamples clients by Poisson(1) weights; every task reduces
    its clients to per-replicate weighted sums, so the shuffle carries
    ``replicates x 2`` rows per task whatever the number of clients. The
    observed totals travel the same way as replicate -1.
    """
    starters = status.where(F.col("variation").isin(spec.control_arm, spec.test_arm)).select(
        "client_id", F.col("completed").cast("int").alias("completed"), (F.col("variation") == spec.test_arm).alias("is_test")
    )
    sums = starters.mapInPandas(_replicate_sums(replicates, seed), _REPLICATE_SCHEMA)
    per_rep = sums.groupBy("replicate").agg(
        F.sum(F.when(F.col("is_test"), F.col("w"))).alias("n_t"),
        F.sum(F.when(~F.col("is_test"), F.col("w"))).alias("n_c"),
        F.try_divide(F.sum(F.when(F.col("is_test"), F.col("wx"))), F.sum(F.when(F.col("is_test"), F.col("w")))).alias("rate_t"),
        F.try_divide(F.sum(F.when(~F.col("is_test"), F.col("wx"))), F.sum(F.when(~F.col("is_test"), F.col("w")))).alias("rate_c"),
    ).select("replicate", "n_t", "n_c", (F.col("rate_t") - F.col("rate_c")).alias("lift"))
    alpha = (1.0 - level) / 2.0
    boot = F.when(F.col("replicate") >= 0, F.col("lift"))
    observed = F.col("replicate") == -1
    return per_rep.agg(
        F.max(F.when(observed, F.col("n_c"))).cast("bigint").alias("n_control"),
        F.max(F.when(observed, F.col("n_t"))).cast("bigint").alias("n_test"),
        F.max(F.when(observed, F.col("lift"))).alias("lift"),
        F.percentile(boot, alpha).alias("ci_low"),
        F.percentile(boot, 1.0 - alpha).alias("ci_high"),
        F.stddev_samp(boot).alias("lift_se"),
        F.count(boot).alias("replicates"),
        F.lit(level).alias("level"),
    )
