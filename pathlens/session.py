"""Session settings the analyses are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins by measured size (broadcasting only small
# sides), coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot client also where the next join or grouping could have reused
    # the partitioning by client; that step then shuffles on its own keys.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip capturing the Python call site of every column expression; it only
    # enriches error messages and costs about a millisecond per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pathlens", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` names it on a cluster. Where it is unset, a
    ``_checkpoints`` folder under the warehouse (``spark.sql.warehouse.dir``) is
    set and used instead, unless that is a local folder that a cluster's executors
    would not share. Spark makes a new folder each time one is set, so the first is
    kept: a stream that runs again then finds its checkpoint.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
            if path.startswith(("/", "file:")) and not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()
