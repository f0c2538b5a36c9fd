"""From the raw inputs to the experiment cohort.

``enriched_hits`` is every hit of the period with its client's arm and profile
attached and its rank in the visit; ``cohort_hits`` keeps the Control and Test
clients whose age is known, the population of every funnel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.columns import in_period, step_ordinal
from pathlens.functions.ranking import rank_by_time
from pathlens.sources.readers import Inputs, union_hits
from pathlens.spec import DEFAULT_SPEC, KEYS, PROFILE8, FunnelSpec

ENRICHED_COLUMNS = (
    *KEYS,
    "process_step",
    "step_nbr",
    "visit_rank",
    "date_time",
    "dte",
    "variation",
    *PROFILE8,
)
COHORT_COLUMNS = tuple(c for c in ENRICHED_COLUMNS if c != "step_nbr")


def period_hits(parts: tuple[DataFrame, ...], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Both hit parts concatenated with copies kept, restricted to the period.

    Parts read from the date-partitioned hit table carry ``hit_date``; the
    period is then also applied to it, so whole date partitions are pruned.
    """
    pruned = tuple(
        p.where(F.col("hit_date").between(F.lit(spec.period_start), F.lit(spec.period_end))) if "hit_date" in p.columns else p
        for p in parts
    )
    return union_hits(pruned).where(in_period("date_time", spec.period_start, spec.period_end))


def attach_dimensions(hits: DataFrame, split: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join the arm and the eight profile columns by ``client_id``, and add the hit's date ``dte``.

    A client with k rows in a dimension gives k rows per hit, and a NULL
    ``client_id`` matches nothing. Hits need a time. The dimensions are first
    joined to the days on which each client has hits, and then to the hits by
    client and day. The hits are shuffled once that way, a client with a large
    share of them is dealt out by day instead of filling one task, and grouping
    by client and day needs no further shuffle. The session's number of shuffle
    partitions is kept, as these groupings need far more memory than the
    compressed hits, by whose size adaptive execution would merge partitions. A
    stream cannot be read twice, so its hits are joined by client alone.
    """
    split, profiles = split.select("client_id", "variation"), profiles.select("client_id", *PROFILE8)
    dated = hits.withColumn("dte", F.to_date("date_time"))
    if hits.isStreaming:
        return dated.join(split, "client_id", "left").join(profiles, "client_id", "left")
    days = dated.select("client_id", "dte").distinct()
    known = days.join(split, "client_id", "left").join(profiles, "client_id", "left")
    partitions = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dated.repartition(partitions, "client_id", "dte").join(known, ["client_id", "dte"], "left")


def enriched_hits(inputs: Inputs, spec: FunnelSpec = DEFAULT_SPEC, with_rank: bool = True) -> DataFrame:
    """Period hits with arm, profile, step number, date and rank in the visit.

    ``visit_rank`` is ``RANK()`` by ``date_time`` within ``visit_id`` over all
    enriched rows (join copies included), NULL ``visit_id`` being one group.
    Without ``with_rank`` the column is NULL and no ranking work is planned; the
    funnels never read it.
    """
    hits = attach_dimensions(period_hits(inputs.hit_parts, spec), inputs.split, inputs.profiles)
    enriched = hits.select(
        *KEYS,
        "process_step",
        step_ordinal("process_step", spec.steps).alias("step_nbr"),
        F.lit(None).cast("int").alias("visit_rank"),
        "date_time",
        "dte",
        "variation",
        *PROFILE8,
    )
    return with_visit_rank(enriched) if with_rank else enriched


def with_visit_rank(enriched: DataFrame) -> DataFrame:
    """Fill ``visit_rank`` of enriched hits made without it."""
    return rank_by_time(enriched.drop("visit_rank"), "visit_id", "date_time", "visit_rank").select(*enriched.columns)


def in_cohort(spec: FunnelSpec = DEFAULT_SPEC):
    """Rows of an exact experiment arm whose client has a known age."""
    return F.col("variation").isin(*spec.arms) & F.col("clnt_age").isNotNull()


def cohort_from_enriched(enriched: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Filter enriched hits to the cohort; ranks are kept, not recomputed."""
    return enriched.where(in_cohort(spec)).select(*COHORT_COLUMNS)


def cohort_hits(inputs: Inputs, spec: FunnelSpec = DEFAULT_SPEC, with_rank: bool = True) -> DataFrame:
    """Enriched period hits of the experiment arms with a known age."""
    return cohort_from_enriched(enriched_hits(inputs, spec, with_rank=with_rank), spec)


def shared_visitors(period: DataFrame) -> DataFrame:
    """Visitor ids (NULL being one group) seen with more than one client."""
    return (
        period.groupBy("visitor_id")
        .agg(F.count_distinct("client_id").alias("_clients"))
        .where(F.col("_clients") > 1)
        .select("visitor_id")
    )


def shared_visitor_count(shared: DataFrame) -> DataFrame:
    return shared.agg(F.count_distinct("visitor_id").alias("visitor_id_ct_dis"))


def not_in(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is ``NOT IN`` the values ``keys[key]``.

    SQL's rule is kept: a NULL among the keys empties the result, and a NULL in
    ``column`` survives only when there are no keys at all. The match itself is
    a ``left_anti`` join; the NULL rules read one scalar from the keys, so no
    key list is broadcast or collected.
    """
    # 0 without keys, 1 with keys, 2 with a NULL among them.
    state = keys.select(F.coalesce(F.max(F.when(F.col(key).isNull(), 2).otherwise(1)), F.lit(0))).scalar()
    kept = df.join(keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_nk")), F.col(column) == F.col("_nk"), "left_anti")
    return kept.where(state <= F.when(F.col(column).isNull(), 0).otherwise(1))


def cohort_hits_unshared(inputs: Inputs, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort hits whose visitor was never seen with another client.

    A NULL visitor is nobody in particular: it is never shared, and its hits are
    kept only if no visitor is.
    """
    shared = shared_visitors(period_hits(inputs.hit_parts, spec)).where(F.col("visitor_id").isNotNull())
    return not_in(cohort_hits(inputs, spec), "visitor_id", shared, "visitor_id")


# DuckDB statements that state the same results over the four inputs registered
# as views under their table names; tests compare the jobs with them.
COHORT_CTES_SQL = """
hits AS (
    SELECT client_id, visitor_id, visit_id, process_step, date_time FROM web_hits_pt1
    UNION ALL
    SELECT client_id, visitor_id, visit_id, process_step, date_time FROM web_hits_pt2
),
period AS (
    SELECT * FROM hits
    WHERE CAST(date_time AS DATE) >= DATE '2017-03-15' AND CAST(date_time AS DATE) <= DATE '2017-04-30'
),
enriched AS (
    SELECT h.client_id, h.visitor_id, h.visit_id, h.process_step,
        CAST(CASE h.process_step WHEN 'start' THEN 1 WHEN 'step_1' THEN 2 WHEN 'step_2' THEN 3
             WHEN 'step_3' THEN 4 WHEN 'confirm' THEN 5 ELSE 0 END AS INTEGER) AS step_nbr,
        CAST(RANK() OVER (PARTITION BY h.visit_id ORDER BY h.date_time) AS INTEGER) AS visit_rank,
        h.date_time, CAST(h.date_time AS DATE) AS dte, s.variation,
        p.clnt_tenure_yr, p.clnt_tenure_mnth, p.clnt_age, p.gendr, p.num_accts, p.bal,
        p.calls_6_mnth, p.logons_6_mnth
    FROM period h
    LEFT JOIN experiment_split s ON h.client_id = s.client_id
    LEFT JOIN client_profiles p ON h.client_id = p.client_id
),
cohort AS (
    SELECT * EXCLUDE (step_nbr) FROM enriched
    WHERE variation IN ('Control', 'Test') AND clnt_age IS NOT NULL
),
counts AS (
    SELECT client_id, visitor_id, visit_id, dte, variation,
        clnt_tenure_yr, clnt_tenure_mnth, clnt_age, gendr, num_accts, bal, calls_6_mnth, logons_6_mnth,
        COUNT(*) FILTER (WHERE process_step = 'start') AS p1_start,
        COUNT(*) FILTER (WHERE process_step = 'step_1') AS p2_step1,
        COUNT(*) FILTER (WHERE process_step = 'step_2') AS p3_step2,
        COUNT(*) FILTER (WHERE process_step = 'step_3') AS p4_step3,
        COUNT(*) FILTER (WHERE process_step = 'confirm') AS pg5_confirm
    FROM cohort
    GROUP BY ALL
),
flags AS (
    SELECT DISTINCT client_id, visitor_id, visit_id, dte, variation,
        clnt_tenure_yr, clnt_age, num_accts, bal, calls_6_mnth, logons_6_mnth,
        p1_start, p2_step1, p3_step2, p4_step3, pg5_confirm,
        CAST(p1_start > 0 AS INTEGER) AS cmpltd_p1_start,
        CAST(p1_start > 0 AND p2_step1 > 0 AS INTEGER) AS cmpltd_p2_step1,
        CAST(p1_start > 0 AND p2_step1 > 0 AND p3_step2 > 0 AS INTEGER) AS cmpltd_p3_step2,
        CAST(p1_start > 0 AND p2_step1 > 0 AND p3_step2 > 0 AND p4_step3 > 0 AS INTEGER) AS cmpltd_p4_step3,
        CAST(p1_start > 0 AND p2_step1 > 0 AND p3_step2 > 0 AND p4_step3 > 0 AND pg5_confirm > 0 AS INTEGER)
            AS cmpltd_pg5_confirm
    FROM counts
),
client_day AS (
    SELECT client_id, dte, variation, clnt_tenure_yr, clnt_age, num_accts, bal, calls_6_mnth, logons_6_mnth,
        pg, CAST(COUNT(*) AS BIGINT) AS sum_sessions
    FROM (
        SELECT *, '1-start' AS pg FROM flags WHERE cmpltd_p1_start = 1
        UNION ALL SELECT *, '2-step1' FROM flags WHERE cmpltd_p2_step1 = 1
        UNION ALL SELECT *, '3-step2' FROM flags WHERE cmpltd_p3_step2 = 1
        UNION ALL SELECT *, '4-step3' FROM flags WHERE cmpltd_p4_step3 = 1
        UNION ALL SELECT *, '5-confirm' FROM flags WHERE cmpltd_pg5_confirm = 1
    )
    GROUP BY ALL
),
shared AS (
    SELECT visitor_id FROM period GROUP BY visitor_id HAVING COUNT(DISTINCT client_id) > 1
)
"""


def with_cohort_ctes(body: str) -> str:
    """A complete DuckDB statement: the cohort CTEs followed by ``body``."""
    return "WITH " + COHORT_CTES_SQL.strip() + "\n" + body.strip()


ENRICHED_HITS_SQL = with_cohort_ctes("SELECT * FROM enriched")
COHORT_HITS_SQL = with_cohort_ctes("SELECT * FROM cohort")
COHORT_HITS_UNSHARED_SQL = with_cohort_ctes("SELECT * FROM cohort WHERE visitor_id NOT IN (SELECT visitor_id FROM shared WHERE visitor_id IS NOT NULL)")
SHARED_VISITORS_SQL = with_cohort_ctes("SELECT visitor_id FROM shared")
SHARED_VISITOR_COUNT_SQL = with_cohort_ctes("SELECT COUNT(DISTINCT visitor_id) AS visitor_id_ct_dis FROM shared")
