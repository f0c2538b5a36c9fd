"""Publishing results under a name: session views and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathlens.plans.versions import write_version


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.dropTempView(name)


def table_location(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def write_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), location: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table ``name`` and point the name at it.

    The data goes to a fresh version folder under ``<warehouse>/<name>`` (see
    ``versions``); the catalog entry is an external table, so re-pointing it on
    a rerun replaces the result without removing any files. Returns a scan of
    the written table.
    """
    spark = df.sparkSession
    path = write_version(df, location or table_location(spark, name), partition_by)
    qualified = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(qualified):
        if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
            raise ValueError(f"{qualified} exists and is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {qualified}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet{partitioned} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(qualified)
    # The qualified name reads the table even where a view of that name exists.
    return spark.table(qualified)
