"""Scan the four inputs under their declared schemas.

Tables are named after the files: ``web_hits_pt1`` and ``web_hits_pt2`` (the hit
log in two parts), ``experiment_split`` (client to arm) and ``client_profiles``
(client demographics). A folder may hold each as a Parquet file or directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.sources.schemas import HIT_SCHEMA, PROFILE_SCHEMA, SPLIT_SCHEMA

HIT_PARTS = ("web_hits_pt1", "web_hits_pt2")
SPLIT_TABLE = "experiment_split"
PROFILE_TABLE = "client_profiles"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HIT_SCHEMA).parquet(path)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The four inputs of a readout, as lazy scans."""

    hits_pt1: DataFrame
    hits_pt2: DataFrame
    split: DataFrame
    profiles: DataFrame

    @property
    def hit_parts(self) -> tuple[DataFrame, DataFrame]:
        return (self.hits_pt1, self.hits_pt2)


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Lazy scans of the four tables found in ``data_dir``."""
    return Inputs(
        hits_pt1=read_hits(spark, table_path(data_dir, HIT_PARTS[0])),
        hits_pt2=read_hits(spark, table_path(data_dir, HIT_PARTS[1])),
        split=read_split(spark, table_path(data_dir, SPLIT_TABLE)),
        profiles=read_profiles(spark, table_path(data_dir, PROFILE_TABLE)),
    )


def union_hits(parts: tuple[DataFrame, ...] | list[DataFrame], tag: str | None = None) -> DataFrame:
    """Concatenate hit-log parts, keeping copies (``UNION ALL``).

    With ``tag``, each row carries the 1-based number of its part in that column.
    """
    tagged = []
    for i, part in enumerate(parts, start=1):
        cols: list[Column | str] = list(HIT_SCHEMA.fieldNames())
        if tag is None and part.columns == cols:
            tagged.append(part)
            continue
        if tag is not None:
            cols.append(F.lit(i).alias(tag))
        tagged.append(part.select(*cols))
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other)
    return out


def inputs_from_hit_log(spark: SparkSession, hit_log: DataFrame, data_dir: str) -> Inputs:
    """Inputs whose hits come from the tagged, date-partitioned hit table.

    ``hit_log`` carries ``source_part`` and ``hit_date`` (see
    ``sources.ingest``); the dimensions are read from ``data_dir``.
    """
    return Inputs(
        hits_pt1=hit_log.where(F.col("source_part") == 1),
        hits_pt2=hit_log.where(F.col("source_part") == 2),
        split=read_split(spark, table_path(data_dir, SPLIT_TABLE)),
        profiles=read_profiles(spark, table_path(data_dir, PROFILE_TABLE)),
    )
