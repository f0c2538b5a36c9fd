"""Structured Streaming over the hit files.

The hit files are read as a file stream under the declared schema. There is no
watermark anywhere: the contracts count every hit however late it arrives, so
aggregation state is kept per visit-day (in the checkpointed state store)
rather than expired.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.operators import cohort as cohort_ops
from pathlens.operators import funnel
from pathlens.plans.versions import latest_path, write_version
from pathlens.sources.readers import load_inputs
from pathlens.sources.schemas import HIT_COLUMNS, HIT_SCHEMA
from pathlens.spec import DEFAULT_SPEC, FunnelSpec
from pathlens.streaming.locations import checkpoint_path, table_path

HIT_FILES_GLOB = "web_hits_pt*.parquet"
#: Micro-batches into which the files of a folder are dealt.
BACKLOG_BATCHES = 2


def hit_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The hit files of ``data_dir`` as a stream.

    Each micro-batch reads the dimensions and the whole state again. By default the
    files are therefore dealt into at most ``BACKLOG_BATCHES`` micro-batches, so that
    a backlog of many files costs no more passes than one of a few.
    """
    files = f"{data_dir.rstrip('/')}/{HIT_FILES_GLOB}"
    if files_per_trigger is None:
        waiting = len(spark.read.schema(HIT_SCHEMA).parquet(files).inputFiles())
        files_per_trigger = max(1, math.ceil(waiting / BACKLOG_BATCHES))
    return spark.readStream.schema(HIT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(files)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_hit_ingest(spark: SparkSession, data_dir: str) -> str:
    """Land every streamed hit in a Parquet table partitioned by ``hit_date``.

    The file sink commits each micro-batch through its metadata log and the
    source offsets through the checkpoint, so a restart neither loses nor
    repeats rows. Returns the table's folder.
    """
    out = table_path(spark, "streamed_hits", data_dir)
    landed = hit_stream(spark, data_dir).select(*HIT_COLUMNS, F.to_date("date_time").alias("hit_date"))
    _run(
        landed.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint_path(spark, "streamed_hits", data_dir))
        .partitionBy("hit_date")
        .outputMode("append")
    )
    return out


def read_landed_hits(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*HIT_SCHEMA.fields, T.StructField("hit_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*HIT_COLUMNS, "hit_date")


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version of a streamed result (empty before the first)."""
    path = latest_path(spark, root)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def _cohort_stream(spark: SparkSession, data_dir: str, spec: FunnelSpec) -> DataFrame:
    """Streamed cohort hits: period filter and a stream-static join to the dimensions."""
    static = load_inputs(spark, data_dir)
    hits = hit_stream(spark, data_dir).where(
        cohort_ops.in_period("date_time", spec.period_start, spec.period_end)
    )
    enriched = cohort_ops.attach_dimensions(hits, static.split, static.profiles)
    return enriched.where(cohort_ops.in_cohort(spec))


def stream_period_funnel(spark: SparkSession, data_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> str:
    """Keep the period funnel table current while hits stream in.

    Visit-day step counts are the streaming state (complete mode); each
    micro-batch turns the current counts into the funnel and commits it as a
    new version of the result (see ``plans.versions``). Returns the result's
    root folder.
    """
    out = table_path(spark, "streaming_period_funnel", data_dir)
    counts = funnel.visit_step_counts(_cohort_stream(spark, data_dir, spec), spec)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(funnel.period_funnel(funnel.visit_step_flags(batch)), out)

    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path(spark, "streaming_period_funnel", data_dir))
        .foreachBatch(publish)
    )
    return out


def stream_completed_visits(spark: SparkSession, data_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> str:
    """Keep per arm and day the number of cohort visits with a confirm hit.

    The state holds one row per (arm, day, visit) with a confirm; each
    micro-batch counts them per arm and day and commits a new version.
    """
    out = table_path(spark, "streaming_completed_visits", data_dir)
    confirmed = (
        _cohort_stream(spark, data_dir, spec)
        .where((F.col("process_step") == spec.steps[-1]) & F.col("visit_id").isNotNull())
        .groupBy("variation", "dte", "visit_id")
        .agg(F.count(F.lit(1)).alias("_hits"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.groupBy("variation", "dte").agg(F.count(F.lit(1)).alias("confirmed_visits")), out)

    _run(
        confirmed.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path(spark, "streaming_completed_visits", data_dir))
        .foreachBatch(publish)
    )
    return out


def _sql():
    from pathlens.operators.cohort import with_cohort_ctes

    landed = """
SELECT client_id, visitor_id, visit_id, process_step, date_time, CAST(date_time AS DATE) AS hit_date FROM web_hits_pt1
UNION ALL
SELECT client_id, visitor_id, visit_id, process_step, date_time, CAST(date_time AS DATE) FROM web_hits_pt2
"""
    confirmed = with_cohort_ctes("""
SELECT variation, dte, COUNT(DISTINCT visit_id) AS confirmed_visits FROM cohort
WHERE process_step = 'confirm' AND visit_id IS NOT NULL GROUP BY ALL
""")
    return landed, confirmed


# DuckDB statements stating the final results once every hit has arrived.
STREAMED_HITS_SQL, COMPLETED_VISITS_SQL = _sql()
