"""The z-tests and the split check against the same arithmetic done in Python."""

import math

import pytest

from pathlens.operators import cohort, funnel
from pathlens.plans import jobs
from tests.compare import duckdb_rows


def z_test(n_c, x_c, n_t, x_t):
    rate_c = x_c / n_c if n_c else None
    rate_t = x_t / n_t if n_t else None
    lift = rate_t - rate_c if rate_c is not None and rate_t is not None else None
    if not n_c or not n_t:
        return rate_c, rate_t, lift, None, None
    p = (x_c + x_t) / (n_c + n_t)
    if p in (0, 1):
        return rate_c, rate_t, lift, None, None
    z = lift / math.sqrt(p * (1 - p) * (1 / n_c + 1 / n_t))
    return rate_c, rate_t, lift, z, math.erfc(abs(z) / math.sqrt(2))


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completion_rate_test(spark, data_root, folder):
    d = str(data_root / folder)
    _, rows = duckdb_rows(d, funnel.PERIOD_FUNNEL_SQL)
    tot = {(v, pg): s for v, pg, s, _, _ in rows}
    n_c, x_c = tot.get(("Control", "1-start"), 0), tot.get(("Control", "5-confirm"), 0)
    n_t, x_t = tot.get(("Test", "1-start"), 0), tot.get(("Test", "5-confirm"), 0)
    (got,) = jobs.completion_rate_test(spark, d).collect()
    assert (got.n_control, got.x_control, got.n_test, got.x_test) == (n_c, x_c, n_t, x_t)
    for a, b in zip((got.rate_control, got.rate_test, got.lift, got.z, got.p_value), z_test(n_c, x_c, n_t, x_t)):
        assert close(a, b)


def test_cumulative_daily_test_ends_at_period_test(spark, data_root):
    d = str(data_root / "sf0.01")
    daily = jobs.cumulative_daily_test(spark, d).orderBy("dte").collect()
    (period,) = jobs.completion_rate_test(spark, d).collect()
    last = daily[-1]
    assert (last.n_control, last.x_control, last.n_test, last.x_test) == (
        period.n_control,
        period.x_control,
        period.n_test,
        period.x_test,
    )
    assert close(last.p_value, period.p_value)
    assert all(a.n_control <= b.n_control for a, b in zip(daily, daily[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_ratio_check(spark, data_root, folder):
    d = str(data_root / folder)
    _, rows = duckdb_rows(d, cohort.with_cohort_ctes("SELECT variation, COUNT(DISTINCT client_id) FROM cohort GROUP BY 1"))
    counts = dict(rows)
    c, t = counts.get("Control", 0), counts.get("Test", 0)
    e = (c + t) / 2
    chi = (c - e) ** 2 / e + (t - e) ** 2 / e
    p = math.erfc(math.sqrt(chi) / math.sqrt(2))
    (got,) = jobs.sample_ratio_check(spark, d).collect()
    assert (got.control_clients, got.test_clients) == (c, t)
    assert close(got.chi_square, chi) and close(got.p_value, p)
    assert got.srm_flag == (p < 0.001)


def test_client_completion_test(spark, data_root):
    d = str(data_root / "sf0.01")
    sql = cohort.with_cohort_ctes("""
SELECT variation, COUNT(*) FILTER (WHERE s), COUNT(*) FILTER (WHERE s AND c) FROM (
  SELECT client_id, variation, MAX(cmpltd_p1_start) = 1 AS s, MAX(cmpltd_pg5_confirm) = 1 AS c FROM flags GROUP BY ALL
) GROUP BY 1""")
    _, rows = duckdb_rows(d, sql)
    by = {v: (n, x) for v, n, x in rows}
    (n_c, x_c), (n_t, x_t) = by["Control"], by["Test"]
    (got,) = jobs.client_completion_test(spark, d).collect()
    assert (got.n_control, got.x_control, got.n_test, got.x_test) == (n_c, x_c, n_t, x_t)
    for a, b in zip((got.rate_control, got.rate_test, got.lift, got.z, got.p_value), z_test(n_c, x_c, n_t, x_t)):
        assert close(a, b)
