"""Blocklists applied to page captures as they stood when a page was fetched.

A blocklist changes: entries are added, withdrawn and added again. Dated entries become
intervals of validity, and every capture is held against the entries that were active
at its fetch time. An entry names a domain and covers its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of all captures from which a host's captures are dealt over several tasks, and over how many.
HOT_SHARE, SHARES = 0.001, 64


def host_of(url: str | Column) -> Column:
    """Host of a URL in lower case, without user, port and closing dot; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each list held each domain: category, domain, ``since`` and ``until`` (null: still listed).

    ``entries`` has category, domain, changed_at and listed (false: withdrawn). A row
    counts until the next change of its category and domain. Of several changes at one
    time, an addition wins. Rows with a null say nothing.
    """
    known = entries.select("category", F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", "").alias("domain"), "changed_at", "listed").dropna()
    changes = known.groupBy("category", "domain", "changed_at").agg(F.bool_or("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("category", "domain").orderBy("changed_at"))
    return changes.withColumn("until", following).where("listed").select("category", "domain", F.col("changed_at").alias("since"), "until")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether a list held the host of each capture, or a domain above it, at fetch time.

    One row per row of ``captures`` (page_id, url, fetched_at): these columns, ``host``,
    ``blocked``, and ``category`` and ``domain`` of the most specific active entry (the
    first category by name, if several). A capture without host or fetch time isn't
    blocked. Entries are looked up once per distinct host; captures then join their
    host's intervals. Hosts with many captures, at most ``1 / HOT_SHARE``, are dealt over
    ``SHARES`` tasks, each with its own copy of the intervals; so are captures without a host.
    """
    hosted = captures.select("page_id", "url", "fetched_at", host_of("url").alias("host"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = hosted.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("captures"))
    hot = F.broadcast(hosts.where(F.col("captures") >= HOT_SHARE * hosts.select(F.sum("captures")).scalar()).select("host", F.lit(SHARES).alias("shares")))
    domains = hosts.select("host", F.explode(above).alias("domain"))
    order = F.struct((-F.length("domain")).alias("rank"), "category", "domain", "since", "until")
    listed = domains.join(validity_intervals(entries), "domain").groupBy("host").agg(F.sort_array(F.collect_list(order)).alias("intervals"))
    active = F.filter("intervals", lambda x: (x["since"] <= F.col("fetched_at")) & (x["until"].isNull() | (F.col("fetched_at") < x["until"])))
    copies = listed.join(hot, "host", "left").select("host", "intervals", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share"))
    shares = F.when(F.col("host").isNull(), SHARES).otherwise(F.coalesce("shares", F.lit(1)))
    dealt = hosted.join(hot, "host", "left").withColumn("share", F.pmod(F.xxhash64("page_id", "url", "fetched_at"), shares).cast("int"))
    found = dealt.join(copies, ["host", "share"], "left").withColumn("entry", F.get(active, F.lit(0)))
    return found.select("page_id", "url", "fetched_at", "host", F.col("entry").isNotNull().alias("blocked"), "entry.category", "entry.domain")
