"""What clients really click: whole page sequences, and the hits behind every strict path."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.columns import ratio, step_ordinal
from pathlens.operators.cohort import enriched_hits, in_cohort, with_cohort_ctes
from pathlens.operators.paths import PATHS_CTES_SQL
from pathlens.sources.readers import Inputs, union_hits
from pathlens.spec import DEFAULT_SPEC, KEYS, FunnelSpec


def visit_paths(cohort: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """How often each full sequence of pages occurs among cohort visits, per arm.

    Hits of a visit at one time stand in step order, and copies count once. A visit is
    put in order by the hour and its hours are then joined, so one task never sorts the
    hits of a huge visit; until then a page is one digit of its step number.
    """
    known = cohort.where(F.col("visit_id").isNotNull()).withColumn("step", step_ordinal("process_step", spec.steps)).where("step > 0")
    digits = lambda rows: F.array_join(F.transform(F.array_sort(rows), lambda r: r["step"]), "")
    hours = known.groupBy("visit_id", "variation", F.date_trunc("hour", "date_time").alias("hour")).agg(
        digits(F.collect_set(F.struct("date_time", F.col("step").cast("string").alias("step")))).alias("step")
    )
    visits = hours.groupBy("visit_id", "variation").agg(digits(F.collect_list(F.struct("hour", "step"))).alias("steps"))
    counted = visits.groupBy("variation", "steps").agg(F.count("*").alias("visits"))
    total = counted.groupBy("variation").agg(F.sum("visits").alias("all_visits"))
    labels = F.array(*map(F.lit, spec.steps))
    path = F.array_join(F.transform(F.split("steps", ""), lambda digit: F.element_at(labels, digit.cast("int"))), ">")
    return counted.join(total, "variation").select("variation", path.alias("path"), "visits", ratio("visits", "all_visits").alias("share"))


def hits_of_clients_visits(inputs: Inputs, client_id: int) -> Inputs:
    """The inputs with only the visits that the client took part in, other clients' hits included."""
    visits = union_hits(inputs.hit_parts).where(F.col("client_id") == client_id).select(F.col("visit_id").alias("_visit")).distinct()
    kept = [part.join(visits, F.col("visit_id").eqNullSafe(F.col("_visit")), "left_semi") for part in inputs.hit_parts]
    return replace(inputs, hits_pt1=kept[0], hits_pt2=kept[1])


def client_journeys(inputs: Inputs, spec: FunnelSpec = DEFAULT_SPEC, client_id: int | None = None) -> DataFrame:
    """Every enriched hit with a client, its rank, whether it is in the cohort and its step on a strict path.

    ``path_step`` is 1 to 5 for a hit that lies on some strict path, ``path_complete``
    tells whether one of these paths reaches confirm. With ``client_id`` only that
    client's hits return, as they are in the full result; only its visits are ranked.

    A path's hits share their keys and the rank of its start, so every hit reads from
    the hits beside it which steps are there; such a group holds the hits of a visit at
    five consecutive ranks at most.
    """
    if client_id is not None:
        inputs = hits_of_clients_visits(inputs, client_id)
    hits = enriched_hits(inputs, spec).where(F.col("client_id").isNotNull() if client_id is None else F.col("client_id") == client_id)
    member = F.coalesce(in_cohort(spec), F.lit(False))
    k = F.col("step_nbr") - 1
    joins = F.col("in_cohort") & (k >= 0) & F.col("visitor_id").isNotNull() & F.col("visit_id").isNotNull()
    marked = hits.withColumn("in_cohort", member).withColumn("_bit", F.when(joins, F.expr("shiftleft(1, step_nbr - 1)")).otherwise(0))
    beside = Window.partitionBy(*KEYS, F.col("visit_rank") - F.greatest(k, F.lit(0)))
    there = marked.withColumn("_there", F.bit_or("_bit").over(beside))
    upto = F.expr("shiftleft(2, step_nbr - 1) - 1")
    on_path = F.when(F.col("in_cohort") & (k == 0), 1).when((F.col("_bit") > 0) & (F.col("_there").bitwiseAND(upto) == upto), F.col("step_nbr"))
    whole = (1 << len(spec.steps)) - 1
    return there.withColumn("path_step", on_path).select(
        "client_id", "visitor_id", "visit_id", "visit_rank", "date_time", "process_step", "variation", "in_cohort", "path_step",
        (F.col("path_step").isNotNull() & (F.col("_bit") > 0) & (F.col("_there") == whole)).alias("path_complete"),
    )


# DuckDB statements stating the same results; see ``cohort.with_cohort_ctes``.
VISIT_PATHS_SQL = with_cohort_ctes("""
, clicks AS (
    SELECT DISTINCT visit_id, variation, date_time, process_step,
        LIST_POSITION(['start', 'step_1', 'step_2', 'step_3', 'confirm'], process_step) AS step
    FROM cohort WHERE visit_id IS NOT NULL AND process_step IN ('start', 'step_1', 'step_2', 'step_3', 'confirm')
),
walks AS (SELECT visit_id, variation, STRING_AGG(process_step, '>' ORDER BY date_time, step) AS path FROM clicks GROUP BY ALL)
SELECT variation, path, COUNT(*) AS visits, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY variation) AS share
FROM walks GROUP BY variation, path
""")
CLIENT_JOURNEYS_SQL = PATHS_CTES_SQL + """
, matched AS (
    SELECT client_id, visitor_id, visit_id, visit_rank + step - 1 AS visit_rank, step, BOOL_OR(confirm_time IS NOT NULL) AS done
    FROM durations, RANGE(1, 6) steps(step)
    WHERE step <= 1 + (step1_pg IS NOT NULL)::INT + (step2_pg IS NOT NULL)::INT + (step3_pg IS NOT NULL)::INT + (confirm_pg IS NOT NULL)::INT
    GROUP BY ALL
),
members AS (SELECT *, COALESCE(variation IN ('Control', 'Test') AND clnt_age IS NOT NULL, FALSE) AS in_cohort FROM enriched)
SELECT e.client_id, e.visitor_id, e.visit_id, e.visit_rank, e.date_time, e.process_step, e.variation, e.in_cohort,
    CAST(m.step AS INTEGER) AS path_step, COALESCE(m.done, FALSE) AS path_complete
FROM members e LEFT JOIN matched m
    ON e.in_cohort AND m.client_id = e.client_id AND m.visitor_id IS NOT DISTINCT FROM e.visitor_id
    AND m.visit_id IS NOT DISTINCT FROM e.visit_id AND m.visit_rank = e.visit_rank AND m.step = e.step_nbr
WHERE e.client_id IS NOT NULL
"""
