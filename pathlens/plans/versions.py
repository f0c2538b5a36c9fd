"""Append-only results: every write lands in a fresh folder, then commits.

A result root holds one folder per written version and a small commit log
(``_commits``, JSON lines of version and folder). A version counts once its
commit row exists, so a write stopped half-way leaves an uncommitted folder
that readers ignore, and a rerun commits a newer version. Nothing is ever
overwritten or removed; the newest committed version is the result.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "_commits"
_COMMIT_SCHEMA = "version string, path string"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{COMMIT_LOG}")
    except AnalysisException:
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def commit(spark: SparkSession, root: str, version: str, path: str) -> None:
    row = spark.createDataFrame([(version, path)], _COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{COMMIT_LOG}")


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), version: str | None = None) -> str:
    """Write ``df`` into a new version folder of ``root`` and commit it; return the folder."""
    version = version or new_version()
    path = f"{root.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    commit(df.sparkSession, root, version, path)
    return path


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None before the first commit."""
    row = commits(spark, root).orderBy(F.col("version").desc()).select("path").limit(1).collect()
    return row[0]["path"] if row else None
