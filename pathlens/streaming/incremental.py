"""Exactly-once batch loads of hit files, and a daily funnel kept current by day.

Both are append-only. A hit store holds each load of a file in its own
``load_id`` partition and a batch log records which load of which file is
committed; readers keep committed loads only. Loading a file already in the
log adds nothing, and a load stopped before its log row leaves rows that no
reader sees, so a rerun neither loses nor doubles rows. The daily funnel keeps
every recomputation of a day as a new version and readers take each day's
newest committed version, which replaces that day's rows whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.operators import cohort as cohort_ops
from pathlens.operators import funnel
from pathlens.plans.versions import new_version
from pathlens.sources.readers import read_hits
from pathlens.sources.schemas import HIT_COLUMNS, HIT_SCHEMA
from pathlens.spec import DEFAULT_SPEC, FunnelSpec

LOG_FOLDER = "_loaded_batches"
_LOG_SCHEMA = "batch string, source_part int, load_id string, rows bigint"
_STORE_SCHEMA = T.StructType(
    [
        *HIT_SCHEMA.fields,
        T.StructField("source_part", T.IntegerType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("hit_date", T.DateType()),
    ]
)


def _log_path(store: str) -> str:
    return f"{store.rstrip('/')}/{LOG_FOLDER}"


def loaded_batches(spark: SparkSession, store: str) -> DataFrame:
    """Committed loads: the first committed load of each batch."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(_log_path(store))
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)
    first = Window.partitionBy("batch").orderBy("load_id")
    return log.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def is_loaded(spark: SparkSession, store: str, batch: str) -> bool:
    return loaded_batches(spark, store).where(F.col("batch") == batch).limit(1).count() > 0


def load_hit_batch(spark: SparkSession, store: str, batch: str, source_part: int, hits: DataFrame) -> bool:
    """Add one file's rows to the store exactly once; False if it was already loaded."""
    if is_loaded(spark, store, batch):
        return False
    load_id = f"{new_version()}-{uuid.uuid4().hex[:6]}"
    tagged = hits.select(
        *HIT_COLUMNS,
        F.lit(source_part).alias("source_part"),
        F.lit(load_id).alias("load_id"),
        F.to_date("date_time").alias("hit_date"),
    )
    tagged.write.mode("append").partitionBy("source_part", "load_id", "hit_date").parquet(store)
    rows = _raw_store(spark, store).where(F.col("load_id") == load_id).count()
    entry = spark.createDataFrame([(batch, source_part, load_id, rows)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(_log_path(store))
    return True


def _raw_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_STORE_SCHEMA).parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Rows of committed loads only; the semi join prunes ``load_id`` partitions."""
    committed = loaded_batches(spark, store).select("load_id")
    return _raw_store(spark, store).join(committed, "load_id", "left_semi").drop("load_id")


def load_hit_files(spark: SparkSession, store: str, files: list[tuple[str, int]]) -> DataFrame:
    """Load (path, source_part) files in the given order, skipping loaded ones."""
    for path, part in files:
        load_hit_batch(spark, store, path.rstrip("/").rsplit("/", 1)[-1], part, read_hits(spark, path))
    return read_store(spark, store).select(*HIT_COLUMNS, "source_part")


_DAY_LOG = "_day_versions"


def upsert_daily_funnel(
    spark: SparkSession,
    store: str,
    funnel_table: str,
    batch_hits: DataFrame,
    split: DataFrame,
    profiles: DataFrame,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> None:
    """Recompute the daily funnel of the days a new batch of hits touches.

    The days come from the batch; their funnel is recomputed from every
    committed hit of those days (a semi join on ``hit_date``, which the store's
    partitions prune on) and appended as a new version, then the version is
    logged for those days. Readers take each day's newest logged version, so a
    touched day's rows are replaced whole and other days keep theirs.
    """
    version = new_version()
    touched = (
        batch_hits.where(cohort_ops.in_period("date_time", spec.period_start, spec.period_end))
        .select(F.to_date("date_time").alias("hit_date"))
        .distinct()
    )
    day_hits = read_store(spark, store).join(touched, "hit_date", "left_semi").select(*HIT_COLUMNS)
    enriched = cohort_ops.attach_dimensions(day_hits, split, profiles)
    flags = funnel.visit_step_flags(funnel.visit_step_counts(enriched.where(cohort_ops.in_cohort(spec)), spec))
    rows = funnel.daily_funnel(flags).withColumn("version", F.lit(version))
    rows.write.mode("append").partitionBy("version").parquet(f"{funnel_table.rstrip('/')}/rows")
    touched.select(F.col("hit_date").alias("dte"), F.lit(version).alias("version")).coalesce(1).write.mode("append").json(
        f"{funnel_table.rstrip('/')}/{_DAY_LOG}"
    )


def read_daily_funnel(spark: SparkSession, funnel_table: str) -> DataFrame:
    schema = (
        "dte date, variation string, pg string, sum_sessions bigint, sum_sessions_prior_step bigint, "
        "sum_sessions_startpg bigint, version string"
    )
    cols = ("dte", "variation", "pg", "sum_sessions", "sum_sessions_prior_step", "sum_sessions_startpg")
    try:
        log = spark.read.schema("dte date, version string").json(f"{funnel_table.rstrip('/')}/{_DAY_LOG}")
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*cols)
    current = log.groupBy("dte").agg(F.max("version").alias("version"))
    rows = spark.read.schema(schema).parquet(f"{funnel_table.rstrip('/')}/rows")
    return rows.join(current, ["dte", "version"], "left_semi").select(*cols)

# DuckDB statement stating the loaded hit table: each file's rows exactly once.
LOADED_HITS_SQL = """
SELECT client_id, visitor_id, visit_id, process_step, date_time, 1 AS source_part FROM web_hits_pt1
UNION ALL
SELECT client_id, visitor_id, visit_id, process_step, date_time, 2 FROM web_hits_pt2
"""
