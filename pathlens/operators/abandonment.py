"""Visits that never reached ``confirm``: their page views and where they ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.columns import ratio, step_ordinal
from pathlens.operators.cohort import not_in
from pathlens.spec import DEFAULT_SPEC, FunnelSpec


def abandoned_page_views(cohort: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Page views per client, arm and label in cohort visits with no confirm hit.

    A visit counts as confirmed when any cohort hit of its ``visit_id`` is a
    ``confirm``. Hits without a visit id confirm nothing, and are kept only if no
    visit is confirmed. Unknown and NULL labels stay as groups; ``process_step_ct``
    counts non-NULL labels, so it is 0 for the NULL group.
    """
    confirmed = cohort.where((F.col("process_step") == spec.steps[-1]) & F.col("visit_id").isNotNull()).select("visit_id")
    kept = not_in(cohort, "visit_id", confirmed, "visit_id")
    return kept.groupBy("client_id", "variation", "process_step").agg(F.count("process_step").alias("process_step_ct"))


def exit_step_of_abandoned_visits(cohort: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Count of abandoned visits per arm by the label of their last hit.

    The last hit is the highest-ordinal label among the hits at the visit's
    latest time (unknown labels rank 0, NULL below all; a tie between
    unknown labels goes to the larger label). A visit whose hits carry
    two arms counts once under each.
    """
    hits = cohort.where(F.col("visit_id").isNotNull() & F.col("date_time").isNotNull())
    ordinal = F.when(F.col("process_step").isNull(), F.lit(-1)).otherwise(step_ordinal("process_step", spec.steps))
    per_visit = hits.groupBy("visit_id").agg(
        F.max_by(F.struct(ordinal.alias("o"), F.col("process_step").alias("s")), F.struct(F.col("date_time"), ordinal, F.col("process_step"))).alias("_last"),
        F.count_if(F.col("process_step") == spec.steps[-1]).alias("_confirms"),
    )
    abandoned = per_visit.where(F.col("_confirms") == 0).select("visit_id", F.col("_last.s").alias("exit_step"))
    arms = hits.select("visit_id", "variation").distinct()
    counted = abandoned.join(arms, "visit_id").groupBy("variation", "exit_step").agg(F.count(F.lit(1)).alias("visits"))
    arm_total = F.sum("visits").over(Window.partitionBy("variation"))
    return counted.select("variation", "exit_step", "visits", ratio(F.col("visits"), arm_total).alias("share"))


def revisit_after_abandon(cohort: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per arm: abandoned visit-days, and how many of them the client makes good later.

    A visit-day (client, arm, visitor, visit, day) is abandoned when it has a
    ``start`` hit but not hits on all five steps (in any order, as in the
    funnel); it is recovered when the same client, in the same arm, has a
    complete visit-day on a later calendar day. ``avg_days_to_recovery`` is the
    mean number of days from an abandoned visit-day to the client's next
    complete day. Copies of hits and of profile rows change nothing.

    Hits collapse to visit-days, then to one row per client, arm and day, each
    aggregated partially before its shuffle; the window that looks for the next
    complete day therefore holds at most one row per calendar day of a client,
    however many hits the client has.
    """
    step_hit = [F.count_if(F.col("process_step") == s) > 0 for s in spec.steps]
    all_steps = step_hit[0]
    for hit in step_hit[1:]:
        all_steps = all_steps & hit
    visit_days = cohort.groupBy("client_id", "variation", "visitor_id", "visit_id", "dte").agg(
        step_hit[0].alias("_started"), all_steps.alias("_completed")
    )
    client_days = visit_days.groupBy("client_id", "variation", "dte").agg(
        F.count_if(F.col("_started") & ~F.col("_completed")).alias("_abandoned"),
        F.bool_or("_completed").alias("_completed"),
    )
    later = Window.partitionBy("client_id", "variation").orderBy("dte").rowsBetween(1, Window.unboundedFollowing)
    next_complete = F.min(F.when(F.col("_completed"), F.col("dte"))).over(later)
    recovered = client_days.select("variation", "dte", "_abandoned", next_complete.alias("_next")).where(
        F.col("_abandoned") > 0
    )
    weight = F.when(F.col("_next").isNotNull(), F.col("_abandoned"))
    per_arm = recovered.groupBy("variation").agg(
        F.sum("_abandoned").cast("bigint").alias("abandoned_visit_days"),
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("recovered_visit_days"),
        F.sum(weight * F.datediff("_next", "dte")).alias("_days"),
    )
    return per_arm.select(
        "variation",
        "abandoned_visit_days",
        "recovered_visit_days",
        ratio("recovered_visit_days", "abandoned_visit_days").alias("recovery_rate"),
        ratio("_days", "recovered_visit_days").alias("avg_days_to_recovery"),
    )


def _sql():
    from pathlens.operators.cohort import with_cohort_ctes

    abandoned = with_cohort_ctes("""
, visits AS (
    SELECT visit_id, BOOL_OR(process_step IS NOT DISTINCT FROM 'confirm') AS confirmed FROM cohort GROUP BY visit_id
),
open_visits AS (
    SELECT visit_id FROM visits
    WHERE CASE WHEN visit_id IS NULL THEN NOT EXISTS (FROM visits WHERE confirmed AND visit_id IS NOT NULL) ELSE NOT confirmed END
)
SELECT client_id, variation, process_step, COUNT(process_step) AS process_step_ct
FROM cohort JOIN open_visits ON cohort.visit_id IS NOT DISTINCT FROM open_visits.visit_id
GROUP BY ALL
""")
    exits = with_cohort_ctes("""
, v AS (
    SELECT *, CASE WHEN process_step IS NULL THEN -1
        ELSE CASE process_step WHEN 'start' THEN 1 WHEN 'step_1' THEN 2 WHEN 'step_2' THEN 3
             WHEN 'step_3' THEN 4 WHEN 'confirm' THEN 5 ELSE 0 END END AS o
    FROM cohort WHERE visit_id IS NOT NULL AND date_time IS NOT NULL
),
last_hit AS (
    SELECT visit_id, arg_max_null(process_step, (date_time, o, process_step)) AS exit_step,
        COUNT(*) FILTER (WHERE process_step = 'confirm') AS confirms
    FROM v GROUP BY visit_id
),
counted AS (
    SELECT a.variation, l.exit_step, COUNT(*) AS visits
    FROM last_hit l JOIN (SELECT DISTINCT visit_id, variation FROM v) a ON a.visit_id = l.visit_id
    WHERE l.confirms = 0 GROUP BY ALL
)
SELECT variation, exit_step, visits, visits / SUM(visits) OVER (PARTITION BY variation) AS share FROM counted
""")
    revisits = with_cohort_ctes("""
, vd AS (
    SELECT client_id, variation, visitor_id, visit_id, dte,
        MAX(cmpltd_p1_start) AS s, MAX(cmpltd_pg5_confirm) AS c
    FROM flags GROUP BY ALL
),
ab AS (
    SELECT a.variation, a.dte,
        (SELECT MIN(b.dte) FROM vd b
         WHERE b.client_id = a.client_id AND b.variation = a.variation AND b.c = 1 AND b.dte > a.dte) AS next_dte
    FROM vd a WHERE a.s = 1 AND a.c = 0
)
SELECT variation, COUNT(*) AS abandoned_visit_days, COUNT(next_dte) AS recovered_visit_days,
    COUNT(next_dte) / COUNT(*) AS recovery_rate,
    CAST(SUM(next_dte - dte) AS DOUBLE) / NULLIF(COUNT(next_dte), 0) AS avg_days_to_recovery
FROM ab GROUP BY variation
""")
    return abandoned, exits, revisits


# DuckDB statements stating the same results; see ``cohort.with_cohort_ctes``.
ABANDONED_PAGE_VIEWS_SQL, EXIT_STEP_OF_ABANDONED_VISITS_SQL, REVISIT_AFTER_ABANDON_SQL = _sql()
