"""Sessions rebuilt from inactivity, to check the given visit ids against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.columns import seconds_between
from pathlens.functions.sequence import with_neighbours, with_running_sum
from pathlens.sources.readers import Inputs, union_hits


def inferred_sessions(inputs: Inputs, gap_s: int = 1800) -> DataFrame:
    """Per visitor, a new session starts at the first hit and after any gap over ``gap_s``.

    Hits are shuffled once, by visitor and day, and cut into the bursts of each day, so
    a visitor with a huge share of hits (a shared device, a robot) is still spread over
    many tasks. Only the bursts then take the minute-bucketed neighbour and running-sum
    steps, which join those that go on past midnight and number the sessions.
    """
    hits = union_hits(inputs.hit_parts).where(F.col("visitor_id").isNotNull() & F.col("date_time").isNotNull())
    day = ["visitor_id", "_day"]
    dated = hits.select("visitor_id", F.to_date("date_time").alias("_day"), "date_time", "visit_id").repartition(*day)
    in_day = Window.partitionBy(*day).orderBy("date_time")
    starts = dated.withColumn("_new", _starts(F.lag("date_time").over(in_day), F.col("date_time"), gap_s))
    # Hits of one time are peers in the running sum, so they share a burst.
    visits = (
        starts.withColumn("_burst", F.sum("_new").over(in_day))
        .groupBy(*day, "_burst", "visit_id")
        .agg(F.min("date_time").alias("_first"), F.max("date_time").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    bursts = visits.groupBy(*day, "_burst").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    linked = with_neighbours(bursts, ["visitor_id"], "_first", ["_last"], previous="prev", following=None)
    opened = linked.select(*day, "_burst", "_first", _starts(F.col("prev._last"), F.col("_first"), gap_s).alias("_new"))
    numbered = (
        with_running_sum(opened, ["visitor_id"], "_first", "_new", "session_nbr")
        .groupBy(*day)
        .agg(F.map_from_entries(F.collect_list(F.struct("_burst", "session_nbr"))).alias("_sessions"))
    )
    return (
        visits.join(numbered, day)
        .groupBy("visitor_id", F.col("_sessions")[F.col("_burst")].cast("int").alias("session_nbr"))
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            F.sum("_n").alias("hits"),
            F.count_distinct("visit_id").alias("given_visits"),
        )
    )


def _starts(before: Column, time: Column, gap_s: int) -> Column:
    """1 where a session starts at ``time``, given the time before it, else 0."""
    return F.when(before.isNull() | (seconds_between(before, time) > gap_s), 1).otherwise(0)


INFERRED_SESSIONS_SQL = """
WITH h AS (SELECT * FROM (SELECT * FROM web_hits_pt1 UNION ALL SELECT * FROM web_hits_pt2)
           WHERE visitor_id IS NOT NULL AND date_time IS NOT NULL),
t AS (SELECT visitor_id, date_time, COUNT(*) AS n FROM h GROUP BY ALL),
g AS (SELECT *, CASE WHEN prev IS NULL OR (epoch_us(date_time) - epoch_us(prev)) / 1e6 > 1800 THEN 1 ELSE 0 END AS new
      FROM (SELECT *, LAG(date_time) OVER (PARTITION BY visitor_id ORDER BY date_time) AS prev FROM t)),
s AS (SELECT *, SUM(new) OVER (PARTITION BY visitor_id ORDER BY date_time ROWS UNBOUNDED PRECEDING) AS session_nbr FROM g)
SELECT s.visitor_id, CAST(s.session_nbr AS INTEGER) AS session_nbr, MIN(s.date_time) AS session_start,
    MAX(s.date_time) AS session_end, CAST(SUM(s.n) AS BIGINT) AS hits,
    (SELECT COUNT(DISTINCT h.visit_id) FROM h JOIN s s2 ON h.visitor_id = s2.visitor_id AND h.date_time = s2.date_time
     WHERE s2.visitor_id = s.visitor_id AND s2.session_nbr = s.session_nbr) AS given_visits
FROM s GROUP BY s.visitor_id, s.session_nbr
"""
