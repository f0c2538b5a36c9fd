"""Audits of the inputs and of each preparation stage.

These are the checks a readout runs before trusting its funnels: sizes and
client counts, date coverage, clients without demographics, repeated dimension
keys, copied hits, unknown labels, orphan clients and inconsistent visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.columns import normalized_label, ratio, seconds_between
from pathlens.functions.sequence import with_neighbours
from pathlens.operators.cohort import in_cohort, with_cohort_ctes
from pathlens.operators.funnel import VISIT_DAY_KEYS
from pathlens.sources.readers import HIT_PARTS, PROFILE_TABLE, SPLIT_TABLE, Inputs, union_hits
from pathlens.sources.schemas import HIT_COLUMNS
from pathlens.spec import DEFAULT_SPEC, PROFILE8, FunnelSpec

AUDIT_COLUMNS = ("scope", "variation", "row_ct", "client_ct_dis")


def _total(df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit("total").alias("scope"),
        F.lit(None).cast("string").alias("variation"),
        F.count(F.lit(1)).alias("row_ct"),
        F.count_distinct("client_id").alias("client_ct_dis"),
    )


def _per_arm(df: DataFrame) -> DataFrame:
    return df.groupBy("variation").agg(
        F.count(F.lit(1)).alias("row_ct"), F.count_distinct("client_id").alias("client_ct_dis")
    ).select(F.lit("arm").alias("scope"), "variation", "row_ct", "client_ct_dis")


def _audit(df: DataFrame, label_col: str, label: str, by_arm: bool) -> DataFrame:
    out = _total(df)
    if by_arm:
        out = out.unionByName(_per_arm(df))
    return out.select(F.lit(label).alias(label_col), *AUDIT_COLUMNS)


def source_audit(inputs: Inputs) -> DataFrame:
    """Rows and distinct clients of each input, and of the split per arm."""
    parts = [_audit(p, "relation", name, False) for p, name in zip(inputs.hit_parts, HIT_PARTS)]
    out = parts[0].unionByName(parts[1])
    out = out.unionByName(_audit(inputs.profiles, "relation", PROFILE_TABLE, False))
    return out.unionByName(_audit(inputs.split, "relation", SPLIT_TABLE, True))


def stage_audit(enriched: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and clients after enrichment, the cohort filter and the visit-day count.

    The hits collapse once to visit-days and then to one row per client and arm, which
    holds what all stages and both scopes need.
    """
    member = F.coalesce(in_cohort(spec), F.lit(False))
    visit_days = enriched.groupBy(*VISIT_DAY_KEYS).agg(F.count("*").alias("_rows"))
    stages = {"enriched": F.sum("_rows"), "cohort": F.sum(F.when(member, F.col("_rows")).otherwise(0)), "visit_counts": F.count_if(member)}
    per_client = visit_days.groupBy("client_id", "variation").agg(*[rows.alias(stage) for stage, rows in stages.items()])

    def audit(clients: DataFrame, scope: str, *keys: str) -> DataFrame:
        counts = clients.groupBy(*keys).agg(*[
            F.struct(
                F.lit(stage).alias("stage"),
                F.coalesce(F.sum(stage), F.lit(0)).alias("row_ct"),
                F.count_if(F.col("client_id").isNotNull() & (F.col(stage) > 0)).alias("client_ct_dis"),
            ).alias(stage)
            for stage in stages
        ])
        variation = F.col("variation") if keys else F.lit(None).cast("string").alias("variation")
        found = counts.select(variation, F.inline(F.array(*stages)))
        return found.select("stage", F.lit(scope).alias("scope"), "variation", "row_ct", "client_ct_dis")

    # A client may be in several arms but counts once in the total.
    everyone = per_client.groupBy("client_id").agg(*[F.sum(stage).alias(stage) for stage in stages])
    return audit(everyone, "total").unionByName(audit(per_client, "arm", "variation").where("row_ct > 0"))


def date_coverage(period: DataFrame) -> DataFrame:
    """First and last calendar date among period hits."""
    return period.agg(F.min(F.to_date("date_time")).alias("min_dte"), F.max(F.to_date("date_time")).alias("max_dte"))


def clients_missing_profile(enriched: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Experiment clients with period hits whose age is unknown or who have no profile."""
    return (
        enriched.where(F.col("variation").isin(*spec.arms) & F.col("clnt_age").isNull())
        .select("client_id")
        .distinct()
    )


def dimension_key_audit(inputs: Inputs) -> DataFrame:
    """Clients with several rows in the split or profile table, copies told from conflicts."""

    def repeated(df: DataFrame, name: str) -> DataFrame:
        others = [c for c in df.columns if c != "client_id"]
        # Distinct rows per client: collapse exact copies (NULLs compare equal in
        # grouping), then count what remains.
        per_row = df.groupBy("client_id", *others).agg(F.count(F.lit(1)).alias("_copies"))
        return (
            per_row.groupBy("client_id")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(
                F.lit(name).alias("relation"),
                "client_id",
                F.col("rows").cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.col("distinct_rows") > 1).alias("conflicting"),
            )
        )

    return repeated(inputs.split, SPLIT_TABLE).unionByName(repeated(inputs.profiles, PROFILE_TABLE))


def duplicate_hit_report(inputs: Inputs) -> DataFrame:
    """Exact copies per hit file and over both files together ('all')."""

    def report(df: DataFrame, name: str) -> DataFrame:
        per_row = df.groupBy(*HIT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
        return per_row.agg(
            F.lit(name).alias("relation"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_copies"),
            F.count_if(F.col("_n") > 1).alias("repeated_groups"),
        )

    parts = inputs.hit_parts
    out = report(parts[0], HIT_PARTS[0]).unionByName(report(parts[1], HIT_PARTS[1]))
    return out.unionByName(report(union_hits(parts), "all"))


def unknown_step_labels(inputs: Inputs, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Labels outside the five pages, with counts and the page they normalize to."""
    hits = union_hits(inputs.hit_parts)
    unknown = hits.where(~F.coalesce(F.col("process_step").isin(*spec.steps), F.lit(False)))
    counted = unknown.groupBy("process_step").agg(F.count(F.lit(1)).alias("hits"))
    norm = normalized_label("process_step")
    return counted.select(
        "process_step", "hits", F.when(norm.isin(*spec.steps), norm).alias("normalized")
    )


def orphan_hit_clients(inputs: Inputs) -> DataFrame:
    """Hit-log clients missing from the split table, the profile table, or both."""
    per_client = union_hits(inputs.hit_parts).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    in_split = inputs.split.select("client_id").distinct().select("client_id", F.lit(True).alias("in_split"))
    in_profiles = inputs.profiles.select("client_id").distinct().select("client_id", F.lit(True).alias("in_profiles"))
    joined = per_client.join(in_split, "client_id", "left").join(in_profiles, "client_id", "left")
    return joined.select(
        "client_id",
        F.coalesce("in_split", F.lit(False)).alias("in_split"),
        F.coalesce("in_profiles", F.lit(False)).alias("in_profiles"),
        "hits",
    ).where(~F.col("in_split") | ~F.col("in_profiles"))


def visit_integrity_audit(inputs: Inputs, max_gap_s: float = 1800.0) -> DataFrame:
    """Visits with several clients, visitors or days, rows in both files, or long gaps.

    The largest gap comes from the distinct times of each visit and their
    predecessors (minute-bucketed, so a huge visit is no single task).
    """
    hits = union_hits(inputs.hit_parts, tag="_part").where(F.col("visit_id").isNotNull())
    stats = hits.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct(F.to_date("date_time")).alias("days"),
        (F.count_distinct("_part") > 1).alias("in_both_files"),
    )
    times = hits.where(F.col("date_time").isNotNull()).select("visit_id", "date_time").distinct()
    linked = with_neighbours(times, ["visit_id"], "date_time", [], previous="prev", following=None)
    gaps = linked.select("visit_id", seconds_between(F.col("prev.time"), F.col("date_time")).alias("_gap")).groupBy(
        "visit_id"
    ).agg(F.max("_gap").alias("max_gap_s"))
    out = stats.join(gaps, "visit_id", "left")
    flagged = (
        (F.col("clients") > 1)
        | (F.col("visitors") > 1)
        | (F.col("days") > 1)
        | F.col("in_both_files")
        | F.coalesce(F.col("max_gap_s") > max_gap_s, F.lit(False))
    )
    return out.where(flagged).select("visit_id", "hits", "clients", "visitors", "days", "in_both_files", "max_gap_s")


def daily_hit_volume(inputs: Inputs) -> DataFrame:
    """Hits, visits, clients and rows with a NULL key per file and calendar day."""
    hits = union_hits(inputs.hit_parts, tag="source_part")
    null_key: Column = F.col("client_id").isNull() | F.col("visitor_id").isNull() | F.col("visit_id").isNull()
    return hits.groupBy("source_part", F.to_date("date_time").alias("dte")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("client_id").alias("clients"),
        F.count_if(null_key).alias("null_keys"),
    )


def hourly_step_volume(cohort: DataFrame) -> DataFrame:
    """Cohort hits per arm, hour of day (as stored) and label."""
    return cohort.groupBy("variation", F.hour("date_time").alias("hour"), "process_step").agg(
        F.count(F.lit(1)).alias("hits")
    )


def top_clients_by_hits(inputs: Inputs, top: int = 20) -> DataFrame:
    """The clients with most hits, ties by client id; a top-k report.

    Per-client totals are aggregated first (partially, before the shuffle);
    the ranking then orders one row per client.
    """
    per_client = union_hits(inputs.hit_parts).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("visitor_id").alias("visitors"),
    )
    ranked = per_client.orderBy(F.col("hits").desc(), F.col("client_id").asc()).limit(top)
    order = Window.orderBy(F.col("hits").desc(), F.col("client_id").asc())
    return ranked.select(
        F.row_number().over(order).alias("hit_rank"),
        "client_id",
        "hits",
        "visits",
        "visitors",
        ratio("hits", "visits").alias("hits_per_visit"),
    )


def client_dimension(inputs: Inputs) -> DataFrame:
    """One row per client from both dimensions, conflicts flagged rather than resolved."""
    split = inputs.split.select("client_id", "variation").distinct().groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_split_rows"), F.first("variation").alias("_variation")
    )
    profile_struct = F.struct(*[F.col(c) for c in PROFILE8])
    profiles = inputs.profiles.select("client_id", profile_struct.alias("_p")).distinct().groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_profile_rows"), F.first("_p").alias("_p")
    )
    both = split.join(profiles, "client_id", "full")
    split_conflict = F.coalesce(F.col("_split_rows") > 1, F.lit(False))
    profile_conflict = F.coalesce(F.col("_profile_rows") > 1, F.lit(False))
    return both.select(
        "client_id",
        F.col("_split_rows").isNotNull().alias("has_split"),
        split_conflict.alias("split_conflict"),
        F.when(~split_conflict, F.col("_variation")).alias("variation"),
        F.col("_profile_rows").isNotNull().alias("has_profile"),
        profile_conflict.alias("profile_conflict"),
        *[F.when(~profile_conflict, F.col(f"_p.{c}")).alias(c) for c in PROFILE8],
    )


def tied_hit_visits(cohort: DataFrame) -> DataFrame:
    """Cohort visits in which two rows share a timestamp, per arm."""
    hits = cohort.where(F.col("visit_id").isNotNull() & F.col("date_time").isNotNull())
    per_time = hits.groupBy("visit_id", "date_time").agg(F.count(F.lit(1)).alias("_n"))
    tied = per_time.groupBy("visit_id").agg(F.max("_n").alias("_max"))
    arms = hits.select("variation", "visit_id").distinct()
    joined = arms.join(tied, "visit_id")
    return joined.groupBy("variation").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("_max") > 1).alias("tied_visits")
    ).select("variation", "visits", "tied_visits", ratio("tied_visits", "visits").alias("tied_share"))


def hit_quality_reason(spec: FunnelSpec = DEFAULT_SPEC, max_visitor_len: int = 64) -> Column:
    """Why a hit is quarantined, checked in order; NULL for a clean hit."""
    null_key = F.col("client_id").isNull() | F.col("visit_id").isNull() | F.col("date_time").isNull()
    unknown = ~F.coalesce(F.col("process_step").isin(*spec.steps), F.lit(False))
    long_visitor = F.coalesce(F.length("visitor_id") > max_visitor_len, F.lit(False))
    return (
        F.when(null_key, F.lit("null_key"))
        .when(unknown, F.lit("unknown_step"))
        .when(long_visitor, F.lit("long_visitor"))
    )


def daily_volume_anomalies(inputs: Inputs, window_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose hit count departs from the previous week by more than ``threshold`` deviations.

    Days without hits inside a file's span count 0; the trailing window is
    over calendar days, so each file is one small series of daily totals.
    """
    hits = union_hits(inputs.hit_parts, tag="source_part").where(F.col("date_time").isNotNull())
    daily = hits.groupBy("source_part", F.to_date("date_time").alias("dte")).agg(F.count(F.lit(1)).alias("hits"))
    span = daily.groupBy("source_part").agg(F.min("dte").alias("_lo"), F.max("dte").alias("_hi"))
    days = span.select("source_part", F.explode(F.sequence("_lo", "_hi")).alias("dte"))
    series = days.join(daily, ["source_part", "dte"], "left").select(
        "source_part", "dte", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )
    w = Window.partitionBy("source_part").orderBy("dte").rowsBetween(-window_days, -1)
    stats = series.select(
        "*",
        F.count("hits").over(w).alias("_n"),
        F.avg("hits").over(w).alias("trailing_mean"),
        F.stddev_samp("hits").over(w).alias("_sd"),
    ).where(F.col("_n") == window_days)
    z = F.when(F.col("_sd") != 0, (F.col("hits") - F.col("trailing_mean")) / F.col("_sd"))
    return stats.select("source_part", "dte", "hits", "trailing_mean", z.alias("z")).where(F.abs(F.col("z")) > threshold)


# DuckDB statements stating the same results over the inputs registered as views.
_ALL_HITS = """
    SELECT client_id, visitor_id, visit_id, process_step, date_time, 1 AS source_part FROM web_hits_pt1
    UNION ALL
    SELECT client_id, visitor_id, visit_id, process_step, date_time, 2 FROM web_hits_pt2
"""


def _audit_sql(source: str, label_col: str, label: str, by_arm: bool) -> str:
    total = (
        f"SELECT '{label}' AS {label_col}, 'total' AS scope, CAST(NULL AS VARCHAR) AS variation, "
        f"COUNT(*) AS row_ct, COUNT(DISTINCT client_id) AS client_ct_dis FROM {source}"
    )
    if not by_arm:
        return total
    return total + (
        f" UNION ALL SELECT '{label}', 'arm', variation, COUNT(*), COUNT(DISTINCT client_id) FROM {source} GROUP BY variation"
    )


SOURCE_AUDIT_SQL = " UNION ALL ".join(
    [
        _audit_sql("web_hits_pt1", "relation", "web_hits_pt1", False),
        _audit_sql("web_hits_pt2", "relation", "web_hits_pt2", False),
        _audit_sql("client_profiles", "relation", "client_profiles", False),
        _audit_sql("experiment_split", "relation", "experiment_split", True),
    ]
)
STAGE_AUDIT_SQL = with_cohort_ctes(
    ", visit_days AS (SELECT DISTINCT client_id, visitor_id, visit_id, dte, variation, clnt_tenure_yr, clnt_tenure_mnth, "
    "clnt_age, gendr, num_accts, bal, calls_6_mnth, logons_6_mnth FROM cohort)\n"
    + " UNION ALL ".join(
        [
            _audit_sql("enriched", "stage", "enriched", True),
            _audit_sql("cohort", "stage", "cohort", True),
            _audit_sql("visit_days", "stage", "visit_counts", True),
        ]
    )
)
DATE_COVERAGE_SQL = with_cohort_ctes("SELECT MIN(CAST(date_time AS DATE)) AS min_dte, MAX(CAST(date_time AS DATE)) AS max_dte FROM period")
CLIENTS_MISSING_PROFILE_SQL = with_cohort_ctes(
    "SELECT DISTINCT client_id FROM enriched WHERE variation IN ('Control', 'Test') AND clnt_age IS NULL"
)
DIMENSION_KEY_AUDIT_SQL = """
SELECT 'experiment_split' AS relation, client_id, COUNT(*) AS rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM experiment_split s2 WHERE s2.client_id = s.client_id)) AS distinct_rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM experiment_split s2 WHERE s2.client_id = s.client_id)) > 1 AS conflicting
FROM experiment_split s GROUP BY client_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'client_profiles', client_id, COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM client_profiles p2 WHERE p2.client_id = p.client_id)),
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM client_profiles p2 WHERE p2.client_id = p.client_id)) > 1
FROM client_profiles p GROUP BY client_id HAVING COUNT(*) > 1
"""


def _dup_sql(source: str, name: str) -> str:
    return (
        f"SELECT '{name}' AS relation, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, "
        f"CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups "
        f"FROM (SELECT client_id, visitor_id, visit_id, process_step, date_time, COUNT(*) AS n FROM ({source}) GROUP BY ALL)"
    )


DUPLICATE_HIT_REPORT_SQL = " UNION ALL ".join(
    [
        _dup_sql("SELECT * FROM web_hits_pt1", "web_hits_pt1"),
        _dup_sql("SELECT * FROM web_hits_pt2", "web_hits_pt2"),
        _dup_sql(_ALL_HITS, "all"),
    ]
)
UNKNOWN_STEP_LABELS_SQL = f"""
SELECT process_step, COUNT(*) AS hits,
    CASE WHEN lower(trim(process_step, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('start', 'step_1', 'step_2', 'step_3', 'confirm')
         THEN lower(trim(process_step, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS normalized
FROM ({_ALL_HITS})
WHERE process_step IS NULL OR process_step NOT IN ('start', 'step_1', 'step_2', 'step_3', 'confirm')
GROUP BY process_step
"""
ORPHAN_HIT_CLIENTS_SQL = f"""
SELECT client_id, in_split, in_profiles, hits FROM (
    SELECT h.client_id,
        EXISTS (SELECT 1 FROM experiment_split s WHERE s.client_id = h.client_id) AS in_split,
        EXISTS (SELECT 1 FROM client_profiles p WHERE p.client_id = h.client_id) AS in_profiles,
        COUNT(*) AS hits
    FROM ({_ALL_HITS}) h WHERE h.client_id IS NOT NULL GROUP BY h.client_id
) WHERE NOT in_split OR NOT in_profiles
"""
VISIT_INTEGRITY_AUDIT_SQL = f"""
WITH h AS (SELECT * FROM ({_ALL_HITS}) WHERE visit_id IS NOT NULL),
gaps AS (
    SELECT visit_id, MAX(epoch_us(date_time) - epoch_us(prev)) / 1e6 AS max_gap_s FROM (
        SELECT visit_id, date_time, LAG(date_time) OVER (PARTITION BY visit_id ORDER BY date_time) AS prev
        FROM (SELECT DISTINCT visit_id, date_time FROM h WHERE date_time IS NOT NULL)
    ) GROUP BY visit_id
),
s AS (
    SELECT visit_id, COUNT(*) AS hits, COUNT(DISTINCT client_id) AS clients, COUNT(DISTINCT visitor_id) AS visitors,
        COUNT(DISTINCT CAST(date_time AS DATE)) AS days, COUNT(DISTINCT source_part) > 1 AS in_both_files
    FROM h GROUP BY visit_id
)
SELECT s.visit_id, hits, clients, visitors, days, in_both_files, max_gap_s
FROM s LEFT JOIN gaps g ON s.visit_id = g.visit_id
WHERE clients > 1 OR visitors > 1 OR days > 1 OR in_both_files OR COALESCE(max_gap_s > 1800, FALSE)
"""
DAILY_HIT_VOLUME_SQL = f"""
SELECT CAST(source_part AS INTEGER) AS source_part, CAST(date_time AS DATE) AS dte, COUNT(*) AS hits,
    COUNT(DISTINCT visit_id) AS visits, COUNT(DISTINCT client_id) AS clients,
    COUNT(*) FILTER (WHERE client_id IS NULL OR visitor_id IS NULL OR visit_id IS NULL) AS null_keys
FROM ({_ALL_HITS}) GROUP BY 1, 2
"""
HOURLY_STEP_VOLUME_SQL = with_cohort_ctes(
    "SELECT variation, CAST(hour(date_time) AS INTEGER) AS hour, process_step, COUNT(*) AS hits FROM cohort GROUP BY ALL"
)
TOP_CLIENTS_BY_HITS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY hits DESC, client_id) AS INTEGER) AS hit_rank, client_id, hits, visits, visitors,
    hits / NULLIF(visits, 0) AS hits_per_visit
FROM (
    SELECT client_id, COUNT(*) AS hits, COUNT(DISTINCT visit_id) AS visits, COUNT(DISTINCT visitor_id) AS visitors
    FROM ({_ALL_HITS}) WHERE client_id IS NOT NULL GROUP BY client_id
)
QUALIFY hit_rank <= 20
"""
CLIENT_DIMENSION_SQL = """
WITH s AS (SELECT client_id, COUNT(*) AS n, MIN(variation) AS v FROM (SELECT DISTINCT client_id, variation FROM experiment_split) GROUP BY client_id),
p AS (SELECT client_id, COUNT(*) AS n, arg_min_null(clnt_tenure_yr, 1) AS clnt_tenure_yr, arg_min_null(clnt_tenure_mnth, 1) AS clnt_tenure_mnth,
        arg_min_null(clnt_age, 1) AS clnt_age, arg_min_null(gendr, 1) AS gendr, arg_min_null(num_accts, 1) AS num_accts, arg_min_null(bal, 1) AS bal,
        arg_min_null(calls_6_mnth, 1) AS calls_6_mnth, arg_min_null(logons_6_mnth, 1) AS logons_6_mnth
      FROM (SELECT DISTINCT * FROM client_profiles) GROUP BY client_id)
SELECT COALESCE(s.client_id, p.client_id) AS client_id, s.n IS NOT NULL AS has_split, COALESCE(s.n > 1, FALSE) AS split_conflict,
    CASE WHEN COALESCE(s.n > 1, FALSE) THEN NULL ELSE s.v END AS variation,
    p.n IS NOT NULL AS has_profile, COALESCE(p.n > 1, FALSE) AS profile_conflict,
    CASE WHEN p.n = 1 THEN p.clnt_tenure_yr END AS clnt_tenure_yr, CASE WHEN p.n = 1 THEN p.clnt_tenure_mnth END AS clnt_tenure_mnth,
    CASE WHEN p.n = 1 THEN p.clnt_age END AS clnt_age, CASE WHEN p.n = 1 THEN p.gendr END AS gendr,
    CASE WHEN p.n = 1 THEN p.num_accts END AS num_accts, CASE WHEN p.n = 1 THEN p.bal END AS bal,
    CASE WHEN p.n = 1 THEN p.calls_6_mnth END AS calls_6_mnth, CASE WHEN p.n = 1 THEN p.logons_6_mnth END AS logons_6_mnth
FROM s FULL OUTER JOIN p ON s.client_id = p.client_id
"""
TIED_HIT_VISITS_SQL = with_cohort_ctes("""
, h AS (SELECT * FROM cohort WHERE visit_id IS NOT NULL AND date_time IS NOT NULL),
t AS (SELECT visit_id, MAX(n) AS mx FROM (SELECT visit_id, date_time, COUNT(*) AS n FROM h GROUP BY ALL) GROUP BY visit_id)
SELECT a.variation, COUNT(*) AS visits, COUNT(*) FILTER (WHERE t.mx > 1) AS tied_visits,
    COUNT(*) FILTER (WHERE t.mx > 1) / COUNT(*) AS tied_share
FROM (SELECT DISTINCT variation, visit_id FROM h) a JOIN t ON a.visit_id = t.visit_id
GROUP BY a.variation
""")
HIT_QUALITY_QUARANTINE_SQL = f"""
SELECT client_id, visitor_id, visit_id, process_step, date_time,
    CASE WHEN client_id IS NULL OR visit_id IS NULL OR date_time IS NULL THEN 'null_key'
         WHEN process_step IS NULL OR process_step NOT IN ('start', 'step_1', 'step_2', 'step_3', 'confirm') THEN 'unknown_step'
         WHEN length(visitor_id) > 64 THEN 'long_visitor' END AS reason
FROM ({_ALL_HITS})
WHERE client_id IS NULL OR visit_id IS NULL OR date_time IS NULL
    OR process_step IS NULL OR process_step NOT IN ('start', 'step_1', 'step_2', 'step_3', 'confirm')
    OR length(visitor_id) > 64
"""
DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH d AS (SELECT source_part, CAST(date_time AS DATE) AS dte, COUNT(*) AS hits FROM ({_ALL_HITS})
           WHERE date_time IS NOT NULL GROUP BY ALL),
span AS (SELECT source_part, MIN(dte) AS lo, MAX(dte) AS hi FROM d GROUP BY source_part),
days AS (SELECT source_part, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dte FROM span),
series AS (SELECT days.source_part, days.dte, COALESCE(d.hits, 0) AS hits FROM days LEFT JOIN d USING (source_part, dte)),
st AS (SELECT *, COUNT(hits) OVER w AS n, AVG(hits) OVER w AS trailing_mean, STDDEV_SAMP(hits) OVER w AS sd FROM series
       WINDOW w AS (PARTITION BY source_part ORDER BY dte ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT CAST(source_part AS INTEGER) AS source_part, dte, CAST(hits AS BIGINT) AS hits, trailing_mean,
    CASE WHEN sd <> 0 THEN (hits - trailing_mean) / sd END AS z
FROM st WHERE n = 7 AND abs(CASE WHEN sd <> 0 THEN (hits - trailing_mean) / sd END) > 3
"""
