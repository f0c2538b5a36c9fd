"""Profiles of the clients in each arm: five statistics of six measures.

Each population is first reduced to distinct (client, arm, measures) rows, so a
client weighs once per distinct measure set. One aggregation per arm yields all
statistics, which are then stacked as five rows: ``distinct count`` (clients),
``minimum``, ``average``, ``maximum`` and ``stdev``. Cells a statistic does
not fill hold 0. Means of integral measures truncate toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.columns import truncated_mean
from pathlens.spec import FLAG_COLS, INTEGRAL_MEASURES, MEASURES6

STAT_NAMES = ("distinct count", "minimum", "average", "maximum", "stdev")


def profile_population(rows: DataFrame) -> DataFrame:
    return rows.select("client_id", "variation", *MEASURES6).distinct()


def profile_summary(population: DataFrame, truncate_means: bool = True, filler: float | None = 0.0) -> DataFrame:
    """Five statistic rows per arm over distinct (client, arm, measures) rows.

    ``filler`` fills the cells a statistic does not use (0 by default, NULL
    with ``None``); ``truncate_means=False`` keeps fractional means of the
    integral measures.
    """
    aggs = [F.count_distinct("client_id").alias("_n")]
    for m in MEASURES6:
        mean = truncated_mean(m) if (truncate_means and m in INTEGRAL_MEASURES) else F.avg(m)
        aggs += [
            F.min(m).cast("double").alias(f"_min_{m}"),
            mean.cast("double").alias(f"_avg_{m}"),
            F.max(m).cast("double").alias(f"_max_{m}"),
            F.stddev_samp(m).alias(f"_std_{m}"),
        ]
    per_arm = population.groupBy("variation").agg(*aggs)
    zero = F.lit(filler).cast("double")

    def row(stat: str, prefix: str | None):
        cells = [F.col(f"{prefix}_{m}") if prefix else zero for m in MEASURES6]
        unused = F.lit(None) if filler is None else F.lit(int(filler))
        n = F.col("_n") if prefix is None else unused.cast("bigint")
        return F.struct(
            F.lit(stat).alias("summary_stat"),
            n.cast("bigint").alias("client_dis_ct"),
            *[c.alias(m) for c, m in zip(cells, MEASURES6)],
        )

    rows = [row(STAT_NAMES[0], None)] + [
        row(stat, prefix) for stat, prefix in zip(STAT_NAMES[1:], ("_min", "_avg", "_max", "_std"))
    ]
    return per_arm.select("variation", F.inline(F.array(*rows)))


def cohort_summary(cohort: DataFrame) -> DataFrame:
    """Profile statistics of all cohort clients per arm."""
    return profile_summary(profile_population(cohort))


def _reached_summary(flags: DataFrame, flag: str, pg: str) -> DataFrame:
    population = profile_population(flags.where(F.col(flag) == 1))
    out = profile_summary(population)
    return out.select("variation", F.lit(pg).alias("pg"), *[c for c in out.columns if c != "variation"])


def starter_summary(flags: DataFrame) -> DataFrame:
    """Profile statistics of clients with a visit-day that reached the start."""
    return _reached_summary(flags, FLAG_COLS[0], "start")


def completer_summary(flags: DataFrame) -> DataFrame:
    """Profile statistics of clients with a visit-day that reached all five steps."""
    return _reached_summary(flags, FLAG_COLS[-1], "confirm")


def _summary_sql(source: str, pg: str | None) -> str:
    from pathlens.operators.cohort import with_cohort_ctes

    pg_col = f"'{pg}' AS pg, " if pg else ""
    ints = ("clnt_tenure_yr", "num_accts", "calls_6_mnth", "logons_6_mnth")

    def stat(name: str, fn: str) -> str:
        cells = []
        for m in MEASURES6:
            if fn == "avg" and m in ints:
                cells.append(f"CAST(TRUNC(SUM({m}) / COUNT({m})) AS DOUBLE) AS {m}")
            else:
                cells.append(f"CAST({fn}({m}) AS DOUBLE) AS {m}")
        return f"SELECT variation, {pg_col}'{name}' AS summary_stat, CAST(0 AS BIGINT) AS client_dis_ct, {', '.join(cells)} FROM pop GROUP BY variation"

    zeros = ", ".join(f"CAST(0 AS DOUBLE) AS {m}" for m in MEASURES6)
    return with_cohort_ctes(f"""
, pop AS (SELECT DISTINCT client_id, variation, {', '.join(MEASURES6)} FROM {source})
SELECT variation, {pg_col}'distinct count' AS summary_stat, CAST(COUNT(DISTINCT client_id) AS BIGINT) AS client_dis_ct, {zeros}
FROM pop GROUP BY variation
UNION ALL {stat('minimum', 'MIN')}
UNION ALL {stat('average', 'avg')}
UNION ALL {stat('maximum', 'MAX')}
UNION ALL {stat('stdev', 'STDDEV_SAMP')}
""".replace("\n, pop AS", ", pop AS", 1))


# DuckDB statements stating the same results; see ``cohort.with_cohort_ctes``.
COHORT_SUMMARY_SQL = _summary_sql("cohort", None)
STARTER_SUMMARY_SQL = _summary_sql("client_day WHERE pg = '1-start'", "start")
COMPLETER_SUMMARY_SQL = _summary_sql("client_day WHERE pg = '5-confirm'", "confirm")
