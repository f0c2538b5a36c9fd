"""Where streaming and incremental jobs keep their tables and checkpoints.

Tables live under the warehouse and checkpoints under the session's
checkpoint folder, both named after the job and a digest of its source folder,
so runs over different sources never share state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from pathlens.plans.publish import table_location
from pathlens.session import checkpoint_dir


def source_tag(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]


def table_path(spark: SparkSession, name: str, source: str) -> str:
    return table_location(spark, f"{name}_{source_tag(source)}")


def checkpoint_path(spark: SparkSession, name: str, source: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}_{source_tag(source)}"
