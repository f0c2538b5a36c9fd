"""Estimates within their stated error, and the Markov chain against a direct solve."""

import math

import numpy as np
import pytest

from pathlens.operators import cohort
from pathlens.plans import jobs
from tests.compare import duckdb_rows

STEPS = ["start", "step_1", "step_2", "step_3", "confirm"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_daily_distinct_within_five_percent(spark, data_root, folder):
    d = str(data_root / folder)
    sql = cohort.with_cohort_ctes(
        "SELECT dte, variation, COUNT(DISTINCT visitor_id), COUNT(DISTINCT visit_id) FROM cohort GROUP BY ALL"
    )
    _, rows = duckdb_rows(d, sql)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    got = {(r.dte, r.variation): (r.visitors, r.visits) for r in jobs.approx_daily_distinct_visitors(spark, d).collect()}
    assert got.keys() == exact.keys()
    for key, (v, s) in exact.items():
        gv, gs = got[key]
        assert abs(gv - v) <= 0.05 * v and abs(gs - s) <= 0.05 * s


def test_heavy_visitors(spark, data_root):
    d = str(data_root / "odd")
    sql = """SELECT visitor_id, COUNT(*) FROM (SELECT visitor_id FROM web_hits_pt1 UNION ALL SELECT visitor_id FROM web_hits_pt2)
             WHERE visitor_id IS NOT NULL GROUP BY 1"""
    _, rows = duckdb_rows(d, sql)
    n = sum(c for _, c in rows)
    got = {r.visitor_id: r.hits for r in jobs.approx_heavy_visitors(spark, d).collect()}
    exact = dict(rows)
    for v, c in exact.items():
        if c >= 0.005 * n:
            assert v in got
        if c < 0.004 * n:
            assert v not in got
    for v, h in got.items():
        assert abs(h - exact[v]) <= 0.001 * n


def _rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= tol * n + 1e-9 for p in positions)


def test_median_balance(spark, data_root):
    d = str(data_root / "sf0.01")
    sql = cohort.with_cohort_ctes("SELECT DISTINCT client_id, variation, bal FROM cohort WHERE bal IS NOT NULL")
    _, rows = duckdb_rows(d, sql)
    for r in jobs.approx_median_balance_by_arm(spark, d).collect():
        vals = [b for _, v, b in rows if v == r.variation]
        assert r.clients == len(vals)
        assert _rank_ok(vals, 0.5, r.median_bal, 0.01) and _rank_ok(vals, 0.9, r.p90_bal, 0.01)


def test_client_sample_is_stable_and_scaled(spark, data_root):
    d = str(data_root / "sf0.01")
    a = sorted(tuple(r) for r in jobs.funnel_on_client_sample(spark, d).collect())
    b = sorted(tuple(r) for r in jobs.funnel_on_client_sample(spark, d).collect())
    assert a == b
    full = {(r.variation, r.pg): r.sum_sessions for r in jobs.period_funnel(spark, d).collect()}
    for r in jobs.funnel_on_client_sample(spark, d, fraction=1.0).collect():
        assert r.est_sum_sessions == full[(r.variation, r.pg)] and r.std_error == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_client_sample_is_near_the_truth(spark, data_root, folder):
    d = str(data_root / folder)
    full = {(r.variation, r.pg): r.sum_sessions for r in jobs.period_funnel(spark, d).collect()}
    sampled = jobs.funnel_on_client_sample(spark, d).collect()
    assert {(r.variation, r.pg) for r in sampled} == full.keys()
    for r in sampled:
        assert 0 < r.std_error < 0.2 * r.est_sum_sessions
        assert abs(r.est_sum_sessions - full[r.variation, r.pg]) < 2.5 * r.std_error


def test_bootstrap_interval_brackets_lift(spark, data_root):
    (r,) = jobs.completion_lift_bootstrap(spark, str(data_root / "sf0.01")).collect()
    assert r.replicates == 1000
    assert r.ci_low < r.lift < r.ci_high
    assert r.lift_se > 0


def test_absorption_matches_direct_solve(spark, data_root):
    d = str(data_root / "odd")
    sql = cohort.with_cohort_ctes(
        "SELECT variation, visit_id, date_time, process_step FROM cohort "
        "WHERE visit_id IS NOT NULL AND process_step IN ('start','step_1','step_2','step_3','confirm')"
    )
    _, rows = duckdb_rows(d, sql)
    seqs = {}
    for v, visit, t, s in rows:
        seqs.setdefault((v, visit), []).append((t, STEPS.index(s) + 1))
    counts = {}
    for (v, _), hits in seqs.items():
        order = [o for _, o in sorted(hits)] + [6]
        for a, b in zip(order, order[1:]):
            counts[(v, a, b)] = counts.get((v, a, b), 0) + 1
    got = {(r.variation, r.from_step): r.p_confirm for r in jobs.step_absorption_probability(spark, d).collect()}
    for arm in {k[0] for k in counts}:
        seen = [s for s in (1, 2, 3, 4) if any(k[0] == arm and k[1] == s for k in counts)]
        q = np.zeros((len(seen), len(seen)))
        r = np.zeros(len(seen))
        for i, s in enumerate(seen):
            tot = sum(c for k, c in counts.items() if k[0] == arm and k[1] == s)
            for (a2, f, t), c in counts.items():
                if a2 == arm and f == s:
                    if t in seen:
                        q[i, seen.index(t)] += c / tot
                    elif t == 5:
                        r[i] += c / tot
        x = np.linalg.solve(np.eye(len(seen)) - q, r)
        for i, s in enumerate(seen):
            assert math.isclose(got[(arm, STEPS[s - 1])], x[i], rel_tol=1e-9, abs_tol=1e-12)
