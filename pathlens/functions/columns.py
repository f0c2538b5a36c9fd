"""Reusable column expressions: step ordinals, time arithmetic, truncating means."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_ordinal(step: str | Column, steps: Sequence[str]) -> Column:
    """1-based position of an exact step label, 0 for any other label or NULL."""
    c = col(step)
    expr = F.when(c == steps[0], F.lit(1))
    for i, s in enumerate(steps[1:], start=2):
        expr = expr.when(c == s, F.lit(i))
    return expr.otherwise(F.lit(0))


def normalized_label(step: str | Column) -> Column:
    """A label with outer white space removed and lower-cased."""
    return F.lower(F.btrim(col(step), F.lit(" \t\n\v\f\r")))


def ntz_literal(d: date) -> Column:
    """Midnight of ``d`` as a zone-free timestamp literal."""
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def in_period(ts: str | Column, start: date, end: date) -> Column:
    """The calendar date of ``ts`` lies in [start, end].

    Written as a half-open timestamp range so the predicate reaches the Parquet
    scan as a pushed filter; NULL timestamps are excluded.
    """
    c = col(ts)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end + timedelta(days=1)))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col(ts))


def epoch_seconds_floor(ts: str | Column) -> Column:
    m = epoch_micros(ts)
    return ((m - F.pmod(m, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second before subtracting, so 00.9 s to
    01.1 s counts 1. NULL if either end is NULL.
    """
    return epoch_seconds_floor(end) - epoch_seconds_floor(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end``, fractions kept."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def truncated_mean(c: str) -> Column:
    """Mean of an integral column truncated toward zero, NULL over no values."""
    return F.expr(f"sum(`{c}`) div count(`{c}`)")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))
