"""Planning the next experiment from the clients of this one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.components import connected_components
from pathlens.operators.cohort import with_cohort_ctes
from pathlens.operators.graph import client_visitor_edges
from pathlens.operators.outcomes import RATIOS_SQL, compare_summed
from pathlens.session import checkpoint_dir
from pathlens.sources.readers import Inputs, union_hits
from pathlens.spec import DEFAULT_SPEC, FLAG_COLS, FunnelSpec

#: Standard errors that a true difference must measure for a two-sided test at the 5 % level to find it with 80 % probability.
DETECTABLE = 2.8016
#: Parts into which units of one kind are dealt, so that no task orders them all.
PARTS = 65_536


def experiment_length_plan(flags: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The smallest lift in completion that an experiment of each length, up to this one's, can detect.

    A client's totals grow from day to day, and so do the sums of their squares over all
    clients. Every day therefore adds the growth of its own active clients, and one pass
    over client-days serves all lengths.
    """
    length = (spec.period_end - spec.period_start).days + 1
    active = flags.where(F.col(FLAG_COLS[0]) == 1).groupBy("client_id", "variation", (F.datediff("dte", F.lit(spec.period_start)) + 1).alias("days"))
    daily = active.agg(F.sum(FLAG_COLS[-1]).cast("double").alias("y"), F.count("*").cast("double").alias("d"))
    # At most one row per client and day of the period.
    so_far = Window.partitionBy("client_id", "variation").orderBy("days")
    totals = daily.select("variation", "days", "y", "d", F.sum("y").over(so_far).alias("y1"), F.sum("d").over(so_far).alias("d1"))
    growth = lambda a, b: F.sum(F.col(f"{a}1") * F.col(f"{b}1") - (F.col(f"{a}1") - F.col(a)) * (F.col(f"{b}1") - F.col(b))).alias(a + b)
    grown = totals.groupBy("variation", "days").agg(
        F.count_if(F.col("d") == F.col("d1")).alias("n"), F.sum("y").alias("y"), F.sum("d").alias("d"), growth("y", "y"), growth("y", "d"), growth("d", "d")
    )
    every = flags.sparkSession.range(1, length + 1).select(F.col("id").cast("int").alias("days"), F.explode(F.array(*map(F.lit, spec.arms))).alias("variation"))
    until = Window.partitionBy("variation").orderBy("days")
    sums = every.join(grown, ["days", "variation"], "left").select(
        "days", "variation", *[F.sum(F.coalesce(c, F.lit(0))).over(until).alias(c) for c in ("n", "y", "d", "yy", "yd", "dd")]
    )
    return compare_summed(sums, "days", spec).select("days", "control_clients", "test_clients", "std_error", (DETECTABLE * F.col("std_error")).alias("detectable_lift"))


def next_experiment_split(inputs: Inputs, spec: FunnelSpec = DEFAULT_SPEC, seed: int = 1) -> DataFrame:
    """A random arm for every client of known age; clients linked by shared visitor ids get the same one.

    Linked clients form a unit, named by its least client. Units that are alike, with
    as many clients to assign and as many of them confirmed before, take turns between the
    arms in an order drawn from ``seed``. Most units are single clients, so each kind is
    dealt into parts by that order, and a part continues where the part before it ended.
    """
    checkpoint_dir(inputs.profiles.sparkSession)
    edges = client_visitor_edges(inputs).checkpoint()
    least = edges.groupBy("visitor_id").agg(F.min("client_id").alias("least"))
    units = connected_components(edges.join(least, "visitor_id").select("client_id", "least")).select(F.col("node").alias("client_id"), F.col("component").alias("unit"))
    confirmed = union_hits(inputs.hit_parts).where((F.col("process_step") == spec.steps[-1]) & F.col("client_id").isNotNull()).select("client_id").distinct()
    eligible = inputs.profiles.where("clnt_age IS NOT NULL AND client_id IS NOT NULL").select("client_id").distinct()
    clients = (
        eligible.join(units, "client_id", "left").join(confirmed.withColumn("confirmed", F.lit(True)), "client_id", "left")
        .select("client_id", F.coalesce("unit", "client_id").alias("unit_id"), F.coalesce("confirmed", F.lit(False)).alias("confirmed_before"))
        .checkpoint()
    )

    drawn = F.xxhash64(F.lit(seed), F.lit("order"), "unit_id")
    kind = ["clients", "confirmed"]
    alike = clients.groupBy("unit_id").agg(F.count("*").alias("clients"), F.count_if("confirmed_before").alias("confirmed"))
    alike = alike.select("*", drawn.alias("drawn"), F.pmod(drawn, F.lit(PARTS)).alias("part")).checkpoint()
    sizes = alike.groupBy(*kind, "part").agg(F.count("*").alias("units"))
    earlier = F.sum("units").over(Window.partitionBy(*kind).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(*kind, "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*kind, "part").orderBy("drawn", "unit_id"))
    first = F.xxhash64(F.lit(seed), F.lit("first"), *kind)
    arm = F.when(F.pmod(place + first, F.lit(2)) == 0, spec.control_arm).otherwise(spec.test_arm)
    arms = alike.join(sizes, [*kind, "part"]).select("unit_id", arm.alias("variation"))
    return clients.join(arms, "unit_id").select("client_id", "unit_id", "confirmed_before", "variation")


# DuckDB statement stating the same result; see ``cohort.with_cohort_ctes``.
EXPERIMENT_LENGTH_PLAN_SQL = with_cohort_ctes("""
, lengths AS (SELECT CAST(range AS INTEGER) AS days FROM range(1, 48)),
per_client AS (
    SELECT days, client_id, variation, SUM(cmpltd_pg5_confirm) AS y, SUM(cmpltd_p1_start) AS d
    FROM flags JOIN lengths ON dte < DATE '2017-03-15' + days GROUP BY ALL
),
""" + RATIOS_SQL.format(key="days") + """
, clients AS (
    SELECT days, COUNT(*) FILTER (WHERE variation = 'Control') AS control_clients, COUNT(*) FILTER (WHERE variation = 'Test') AS test_clients
    FROM per_client WHERE d > 0 GROUP BY days
)
SELECT days, COALESCE(control_clients, 0) AS control_clients, COALESCE(test_clients, 0) AS test_clients,
    std_error, 2.8016 * std_error AS detectable_lift
FROM lengths LEFT JOIN clients USING (days) LEFT JOIN compared USING (days)
""")
