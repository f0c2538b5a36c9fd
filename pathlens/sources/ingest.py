"""Landing the hit log: one validated, date-partitioned hit table.

``ingest_hit_log`` concatenates both files under the declared schema and tags
each row with its file. ``quarantined_hits`` are the rows that later jobs cannot
trust, with the first reason that applies. ``repaired_hits`` mends what it can
instead, from the other hits of the same visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.columns import normalized_label
from pathlens.operators.quality import hit_quality_reason
from pathlens.sources.readers import Inputs, union_hits
from pathlens.sources.schemas import HIT_COLUMNS
from pathlens.spec import DEFAULT_SPEC, FunnelSpec

#: Longest visitor id that counts as one; a broken tag writes longer strings.
LONGEST_VISITOR_ID = 64


def tagged_hit_log(inputs: Inputs) -> DataFrame:
    """Every row of both files, copies and NULLs kept, with ``hit_date`` and ``source_part``."""
    hits = union_hits(inputs.hit_parts, tag="source_part")
    return hits.select(*HIT_COLUMNS, F.to_date("date_time").alias("hit_date"), F.col("source_part").cast("int"))


def with_reason(hits: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    return hits.withColumn("reason", hit_quality_reason(spec))


def clean_hits(reasoned: DataFrame) -> DataFrame:
    return reasoned.where(F.col("reason").isNull()).drop("reason")


def quarantined_hits(reasoned: DataFrame) -> DataFrame:
    return reasoned.where(F.col("reason").isNotNull())


def repaired_hits(inputs: Inputs, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Hits of both files without copies, with clean labels and ids restored from their visit.

    A missing client or visitor (also one with an overlong id) becomes the visit's, if all
    other hits of the visit agree on it. ``source_rows`` is the number of rows that a hit
    stands for, ``repaired`` whether any of them differed. Repairing a repaired log
    changes nothing. Visits are never gathered: one aggregate per visit with gaps joins back.
    """
    label = normalized_label("process_step")
    known = label.isin(*spec.steps)
    overlong = F.length("visitor_id") > LONGEST_VISITOR_ID
    hits = union_hits(inputs.hit_parts).select(
        "client_id", "visit_id", "date_time",
        F.when(~overlong, F.col("visitor_id")).alias("visitor_id"),
        F.when(known, label).otherwise(F.col("process_step")).alias("process_step"),
        (F.coalesce(overlong, F.lit(False)) | F.coalesce(known & (label != F.col("process_step")), F.lit(False))).alias("changed"),
    )
    agreed = lambda c: F.when(F.min(c) == F.max(c), F.min(c))
    visits = (
        hits.where("visit_id IS NOT NULL").groupBy("visit_id")
        .agg(agreed("client_id").alias("own_client"), agreed("visitor_id").alias("own_visitor"), F.bool_or(F.expr("client_id IS NULL OR visitor_id IS NULL")).alias("gaps"))
        .where("gaps").drop("gaps")
    )
    filled = F.expr("client_id IS NULL AND own_client IS NOT NULL OR visitor_id IS NULL AND own_visitor IS NOT NULL")
    restored = hits.join(visits, "visit_id", "left").select(
        F.coalesce("client_id", "own_client").alias("client_id"), F.coalesce("visitor_id", "own_visitor").alias("visitor_id"),
        "visit_id", "process_step", "date_time", (F.col("changed") | filled).alias("changed"),
    )
    return restored.groupBy(*HIT_COLUMNS).agg(F.count(F.lit(1)).alias("source_rows"), F.bool_or("changed").alias("repaired"))


# DuckDB statements stating the same results over the two hit files.
INGEST_HIT_LOG_SQL = """
SELECT client_id, visitor_id, visit_id, process_step, date_time, CAST(date_time AS DATE) AS hit_date, 1 AS source_part
FROM web_hits_pt1
UNION ALL
SELECT client_id, visitor_id, visit_id, process_step, date_time, CAST(date_time AS DATE), 2 FROM web_hits_pt2
"""
REPAIRED_HIT_LOG_SQL = """
WITH stored AS (
    SELECT client_id, visitor_id, visit_id, process_step, date_time FROM web_hits_pt1
    UNION ALL SELECT client_id, visitor_id, visit_id, process_step, date_time FROM web_hits_pt2
),
cleaned AS (
    SELECT *, CASE WHEN LENGTH(visitor_id) <= 64 THEN visitor_id END AS visitor,
        LOWER(TRIM(process_step, ' ' || CHR(9) || CHR(10) || CHR(11) || CHR(12) || CHR(13))) AS label,
        CASE WHEN label IN ('start', 'step_1', 'step_2', 'step_3', 'confirm') THEN label ELSE process_step END AS step
    FROM stored
),
visits AS (
    SELECT visit_id, CASE WHEN COUNT(DISTINCT client_id) = 1 THEN MIN(client_id) END AS own_client,
        CASE WHEN COUNT(DISTINCT visitor) = 1 THEN MIN(visitor) END AS own_visitor
    FROM cleaned WHERE visit_id IS NOT NULL GROUP BY visit_id
),
restored AS (
    SELECT COALESCE(client_id, own_client) AS client, COALESCE(visitor, own_visitor) AS device, cleaned.*
    FROM cleaned LEFT JOIN visits USING (visit_id)
)
SELECT client AS client_id, device AS visitor_id, visit_id, step AS process_step, date_time, COUNT(*) AS source_rows,
    BOOL_OR((client_id, visitor_id, process_step) IS DISTINCT FROM (client, device, step)) AS repaired
FROM restored GROUP BY client, device, visit_id, step, date_time
"""
