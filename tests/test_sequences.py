"""Sessions, shared-device components and segments against direct computations."""

import math

import numpy as np
import pytest

from pathlens.operators import cohort, sessions
from pathlens.plans import jobs
from pathlens.sources.readers import load_inputs
from tests.compare import assert_same_rows, duckdb_rows


def test_inferred_sessions_match_sql(spark, data_root):
    d = str(data_root / "odd")
    got = jobs.inferred_sessions(spark, d)
    cols, expected = duckdb_rows(d, sessions.INFERRED_SESSIONS_SQL)
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], expected, cols)


def test_components_match_union_find(spark, data_root):
    d = str(data_root / "odd")
    sql = """SELECT DISTINCT client_id, visitor_id FROM (SELECT * FROM web_hits_pt1 UNION ALL SELECT * FROM web_hits_pt2)
             WHERE client_id IS NOT NULL AND visitor_id IS NOT NULL"""
    _, edges = duckdb_rows(d, sql)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, v in edges:
        a, b = find(("c", c)), find(("v", v))
        if a != b:
            parent[a] = b
    groups = {}
    for c, v in edges:
        groups.setdefault(find(("c", c)), (set(), set()))
        groups[find(("c", c))][0].add(c)
        groups[find(("c", c))][1].add(v)
    expected = []
    for clients, visitors in groups.values():
        if len(clients) >= 2:
            expected += [(c, min(clients), len(clients), len(visitors)) for c in clients]
    got = [tuple(r) for r in jobs.shared_device_components(spark, d).collect()]
    assert_same_rows(got, expected)


def test_segments_are_a_fixed_point(spark, data_root):
    d = str(data_root / "sf0.01")
    sql = cohort.with_cohort_ctes(
        "SELECT client_id, arg_min(struct_pack(clnt_tenure_yr, clnt_age, num_accts, bal, calls_6_mnth, logons_6_mnth), bal) "
        "FROM (SELECT DISTINCT client_id, clnt_tenure_yr, clnt_age, num_accts, bal, calls_6_mnth, logons_6_mnth FROM cohort "
        "WHERE clnt_tenure_yr IS NOT NULL AND num_accts IS NOT NULL AND bal IS NOT NULL AND calls_6_mnth IS NOT NULL "
        "AND logons_6_mnth IS NOT NULL) GROUP BY client_id"
    )
    _, rows = duckdb_rows(d, sql)
    ids = [r[0] for r in rows]
    x = np.array([list(r[1].values()) for r in rows], dtype=float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    seg = {r.client_id: r.segment for r in jobs.client_segments(spark, d).collect()}
    assert set(seg) == set(ids)
    labels = np.array([seg[i] for i in ids])
    assert set(labels) == set(range(5))
    means = np.array([x[labels == k].mean(axis=0) for k in range(5)])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(ids)), labels]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert math.isfinite(float(own.sum()))
