"""``rank()`` of rows by time within a group, computed so that one huge group
cannot land in a single task.

A plain ``rank().over(partitionBy(group).orderBy(time))`` sorts every row of a
group in one task. Here rows are partitioned by (group, hour of the time)
instead, and ranked inside each hour. A small side table counts the rows of
each (group, hour) (partially aggregated before its shuffle) and sums, per
group, the rows of all earlier hours; adding that offset to the rank inside
the hour gives the rank in the group. The hits are shuffled once, and the
offset table joins them on the same keys, so only the offsets move again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.columns import epoch_micros

_HOUR_MICROS = 3_600_000_000
# Hour index given to NULL times: below every real hour, as RANK() puts
# NULL times first.
_NULL_HOUR = -(2**62)


def rank_by_time(df: DataFrame, group: str, time: str, out: str) -> DataFrame:
    """Append ``out``: the SQL ``RANK()`` of each row by ``time`` within ``group``.

    Ties share a rank and leave a gap; rows with a NULL ``group`` rank together
    as one group, and NULL times sort first.
    """
    # The group travels once, as a key, and is put back at the end.
    keyed = df.select(
        *[c for c in df.columns if c != group],
        F.coalesce(F.col(group), F.lit("")).alias("_rk_g"),
        F.col(group).isNull().alias("_rk_gnull"),
        F.coalesce(F.floor(epoch_micros(time) / F.lit(_HOUR_MICROS)), F.lit(_NULL_HOUR)).alias("_rk_hour"),
    )
    keys = ["_rk_g", "_rk_gnull", "_rk_hour"]
    in_hour = Window.partitionBy(*keys).orderBy(F.col(time).asc_nulls_first())
    ranked = keyed.withColumn("_rk_local", F.rank().over(in_hour))
    earlier = Window.partitionBy("_rk_g", "_rk_gnull").orderBy("_rk_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rk_rows"))
        .select(*keys, F.coalesce(F.sum("_rk_rows").over(earlier), F.lit(0)).alias("_rk_before"))
    )
    joined = ranked.join(offsets, keys, "inner")
    restored = F.when(~F.col("_rk_gnull"), F.col("_rk_g")).alias(group)
    return joined.select(*[restored if c == group else c for c in df.columns], (F.col("_rk_local") + F.col("_rk_before")).cast("int").alias(out))
