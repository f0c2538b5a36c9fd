"""Funnels: which pages each visit-day reached, and totals per arm.

A visit-day reaches step k when steps 1..k each have at least one hit that day,
in any order. Counting is per visit *and* day, so a visit that crosses
midnight is two visit-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.columns import normalized_label
from pathlens.operators.cohort import with_cohort_ctes
from pathlens.spec import (
    COUNT_COLS,
    DEFAULT_SPEC,
    FLAG_COLS,
    KEYS,
    MEASURES6,
    PG_LABELS,
    PROFILE8,
    FunnelSpec,
)

VISIT_DAY_KEYS = (*KEYS, "dte", "variation", *PROFILE8)
FLAG_ROW_COLUMNS = (*KEYS, "dte", "variation", *MEASURES6, *COUNT_COLS, *FLAG_COLS)


def visit_step_counts(cohort: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, normalize_labels: bool = False) -> DataFrame:
    """Hits on each of the five steps per visit-day (NULL keys group as values).

    With ``normalize_labels`` a label matches its step ignoring case and outer
    white space.
    """
    label: Column = normalized_label("process_step") if normalize_labels else F.col("process_step")
    counts = [F.count_if(label == s).alias(c) for s, c in zip(spec.steps, COUNT_COLS)]
    return cohort.groupBy(*VISIT_DAY_KEYS).agg(*counts)


def _cumulative_flags() -> list[Column]:
    reached = F.lit(True)
    flags = []
    for count, flag in zip(COUNT_COLS, FLAG_COLS):
        reached = reached & (F.col(count) > 0)
        flags.append(F.when(reached, F.lit(1)).otherwise(F.lit(0)).alias(flag))
    return flags


def visit_step_flags(counts: DataFrame, assume_unique_clients: bool = False) -> DataFrame:
    """Counts plus cumulative 0/1 flags, as distinct rows.

    Tenure months and gender are not carried, so visit-days that differ only
    in those merge. When every client has at most one profile row, no rows can
    merge; ``assume_unique_clients`` then skips the ``distinct`` and its
    shuffle.
    """
    flags = counts.select(*KEYS, "dte", "variation", *MEASURES6, *COUNT_COLS, *_cumulative_flags())
    return flags if assume_unique_clients else flags.distinct()


def _depth() -> Column:
    """Number of steps a flag row reached (its flags are cumulative)."""
    total = F.lit(0)
    for flag in FLAG_COLS:
        total = total + F.col(flag)
    return total


def _pg_label(step: Column) -> Column:
    return F.element_at(F.array(*[F.lit(p) for p in PG_LABELS]), step)


def client_day_funnel(flags: DataFrame) -> DataFrame:
    """Visit-days reaching each step per client, day, arm and measures.

    Only reached steps are generated (``sequence(1, depth)``), so unreached
    steps have no row rather than a zero.
    """
    keys = ("client_id", "dte", "variation", *MEASURES6)
    reached = flags.where(_depth() > 0).select(*keys, F.explode(F.sequence(F.lit(1), _depth())).alias("_step"))
    return (
        reached.groupBy(*keys, "_step")
        .agg(F.count(F.lit(1)).alias("sum_sessions"))
        .select(*keys, _pg_label(F.col("_step")).alias("pg"), "sum_sessions")
    )


def _summed(flags: DataFrame, *keys: str) -> DataFrame:
    """Visit-days reaching each step per ``keys``, under the names of the flags."""
    return flags.groupBy(*keys).agg(*[F.sum(f).alias(f) for f in FLAG_COLS])


def _funnel_rows(flags: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One aggregation gives every step total of a group; the rows are then
    stacked with the previous step's total and the start total beside each.

    Flags are cumulative, so the previous step of any present row is present
    too and the start total is the first total of its group.
    """
    totals = flags.groupBy(*keys).agg(*[F.sum(f).cast("bigint").alias(f"_s{i}") for i, f in enumerate(FLAG_COLS, 1)])
    rows = []
    for i, pg in enumerate(PG_LABELS, start=1):
        prior = F.col(f"_s{i - 1}") if i > 1 else F.lit(0).cast("bigint")
        rows.append(
            F.struct(
                F.lit(pg).alias("pg"),
                F.col(f"_s{i}").alias("sum_sessions"),
                prior.alias("sum_sessions_prior_step"),
                F.col("_s1").alias("sum_sessions_startpg"),
            )
        )
    stacked = totals.select(*keys, F.inline(F.array(*rows)))
    return stacked.where(F.col("sum_sessions") > 0)


def period_funnel(flags: DataFrame) -> DataFrame:
    """Per arm and step: visit-days reaching it, the previous step's total
    (0 at the start) and the start total."""
    return _funnel_rows(flags, ("variation",))


def daily_funnel(flags: DataFrame) -> DataFrame:
    """The period funnel for each calendar day."""
    return _funnel_rows(flags, ("dte", "variation"))


def funnel_conversion_rates(funnel: DataFrame) -> DataFrame:
    """Step-to-step and start-to-step rates of a period funnel."""
    return funnel.select(
        "variation",
        "pg",
        "sum_sessions",
        F.when(F.col("pg") == PG_LABELS[0], F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.col("sum_sessions").cast("double"), F.col("sum_sessions_prior_step").cast("double")))
        .alias("step_rate"),
        F.try_divide(F.col("sum_sessions").cast("double"), F.col("sum_sessions_startpg").cast("double")).alias("start_rate"),
    )


def daily_completion_rate(daily: DataFrame) -> DataFrame:
    """Share of started visit-days that reached all five steps, per day and arm."""
    return (
        daily.groupBy("dte", "variation")
        .agg(
            F.sum(F.when(F.col("pg") == PG_LABELS[0], F.col("sum_sessions"))).alias("started"),
            F.coalesce(F.sum(F.when(F.col("pg") == PG_LABELS[-1], F.col("sum_sessions"))), F.lit(0)).cast("bigint").alias("completed"),
        )
        .where(F.col("started").isNotNull())
        .select(
            "dte",
            "variation",
            F.col("started").cast("bigint").alias("started"),
            "completed",
            F.try_divide(F.col("completed").cast("double"), F.col("started").cast("double")).alias("completion_rate"),
        )
    )




def funnel_by_tenure_band(flags: DataFrame, band_years: int = 5) -> DataFrame:
    """The period funnel per arm and band of whole tenure years (0-4, 5-9, ...).

    Shows whether the redesign helps new and long-standing clients alike;
    visit-days of clients with unknown tenure form a NULL band.
    """
    band = (F.floor(F.col("clnt_tenure_yr") / F.lit(band_years)) * F.lit(band_years)).cast("int")
    rows = _funnel_rows(flags.withColumn("tenure_band", band), ("variation", "tenure_band"))
    return rows.select("variation", "tenure_band", "pg", "sum_sessions", "sum_sessions_prior_step", "sum_sessions_startpg")


def funnel_by_segment(flags: DataFrame, segments: DataFrame) -> DataFrame:
    """The period funnel per arm and client segment (see ``models.client_segments``).

    Shows in which kinds of clients the redesign helps. ``segments`` holds one
    row per client; visit-days of clients the segmentation could not place (a
    measure unknown) form a NULL segment, so the segments add up to the period
    funnel. Visit-days are summed per client before the join, so a busy client is
    one row there. The segment table grows with the clients, so the join is left to
    adaptive execution, which broadcasts it only when its measured size allows.
    """
    tagged = _summed(flags, "client_id", "variation").join(segments.select("client_id", "segment"), "client_id", "left")
    rows = _funnel_rows(tagged, ("variation", "segment"))
    return rows.select("variation", "segment", "pg", "sum_sessions", "sum_sessions_prior_step", "sum_sessions_startpg")


def funnel_first_vs_return_days(flags: DataFrame) -> DataFrame:
    """The period funnel per arm, split into visit-days on a client's first day
    with cohort hits in the period (``first``) and on later days (``return``).

    Shows whether the redesign helps newcomers and returning clients alike.
    Visit-days are summed per client, arm and day first, so the window sees at
    most one row per day of the period.
    """
    first = F.min("dte").over(Window.partitionBy("client_id", "variation"))
    kind = F.when(F.col("dte") == first, F.lit("first")).otherwise(F.lit("return"))
    tagged = _summed(flags, "client_id", "variation", "dte").withColumn("day_kind", kind)
    rows = _funnel_rows(tagged, ("variation", "day_kind"))
    return rows.select("variation", "day_kind", "pg", "sum_sessions", "sum_sessions_prior_step", "sum_sessions_startpg")


# DuckDB statements stating the same results over the inputs registered as views
# under their table names; tests compare the jobs with them.
def _funnel_body(keys: tuple[str, ...]) -> str:
    """One row of step totals per group, turned into one row per step that was reached."""
    group = ", ".join(keys)
    totals = ", ".join(f"CAST(SUM(sum_sessions) FILTER (WHERE pg = '{name}') AS BIGINT) AS n{i}" for i, name in enumerate(PG_LABELS))
    steps = ", ".join(
        f"{{'pg': '{name}', 'own': n{i}, 'before': {f'n{i - 1}' if i else 'CAST(0 AS BIGINT)'}, 'begun': n0}}" for i, name in enumerate(PG_LABELS)
    )
    return f"""
SELECT {group}, step.pg AS pg, step.own AS sum_sessions, step.before AS sum_sessions_prior_step, step.begun AS sum_sessions_startpg
FROM (SELECT {group}, UNNEST([{steps}]) AS step FROM (SELECT {group}, {totals} FROM client_day GROUP BY {group}))
WHERE step.own IS NOT NULL
"""


VISIT_STEP_COUNTS_SQL = with_cohort_ctes("SELECT * FROM counts")
VISIT_STEP_FLAGS_SQL = with_cohort_ctes("SELECT * FROM flags")
CLIENT_DAY_FUNNEL_SQL = with_cohort_ctes("SELECT * FROM client_day")
PERIOD_FUNNEL_SQL = with_cohort_ctes(_funnel_body(("variation",)))
DAILY_FUNNEL_SQL = with_cohort_ctes(_funnel_body(("dte", "variation")))
FUNNEL_CONVERSION_RATES_SQL = with_cohort_ctes(f"""
SELECT variation, pg, sum_sessions,
    CASE WHEN pg = '1-start' THEN NULL ELSE sum_sessions / NULLIF(sum_sessions_prior_step, 0) END AS step_rate,
    sum_sessions / NULLIF(sum_sessions_startpg, 0) AS start_rate
FROM ({_funnel_body(("variation",))}) f
""")
DAILY_COMPLETION_RATE_SQL = with_cohort_ctes(f"""
SELECT dte, variation, started, completed, completed / started AS completion_rate
FROM (
    SELECT dte, variation,
        CAST(SUM(sum_sessions) FILTER (WHERE pg = '1-start') AS BIGINT) AS started,
        CAST(COALESCE(SUM(sum_sessions) FILTER (WHERE pg = '5-confirm'), 0) AS BIGINT) AS completed
    FROM ({_funnel_body(("dte", "variation"))}) f
    GROUP BY dte, variation
) WHERE started IS NOT NULL
""")
PERIOD_FUNNEL_NORMALIZED_LABELS_SQL = PERIOD_FUNNEL_SQL.replace(
    "FILTER (WHERE process_step = ", "FILTER (WHERE lower(trim(process_step, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = "
)
FUNNEL_BY_TENURE_BAND_SQL = with_cohort_ctes(
    _funnel_body(("variation", "tenure_band")).replace(
        "FROM client_day", "FROM (SELECT *, CAST(floor(clnt_tenure_yr / 5) * 5 AS INTEGER) AS tenure_band FROM client_day)"
    )
)
FUNNEL_FIRST_VS_RETURN_DAYS_SQL = with_cohort_ctes(
    _funnel_body(("variation", "day_kind")).replace(
        "FROM client_day",
        "FROM (SELECT c.*, CASE WHEN c.dte = f.first_dte THEN 'first' ELSE 'return' END AS day_kind FROM client_day c "
        "JOIN (SELECT client_id, variation, MIN(dte) AS first_dte FROM flags GROUP BY ALL) f "
        "ON c.client_id = f.client_id AND c.variation = f.variation)",
    )
)
