"""The hand-worked case: every analysis against values worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pathlens.operators import abandonment, cohort, funnel, quality, summary
from tests.golden import VISITS, golden_inputs


def flags_of(inputs):
    return funnel.visit_step_flags(funnel.visit_step_counts(cohort.cohort_hits(inputs, with_rank=False)))


@pytest.fixture(scope="module")
def g(spark):
    return golden_inputs(spark)


def test_source_audit(g):
    rows = {(r.relation, r.scope, r.variation): (r.row_ct, r.client_ct_dis) for r in quality.source_audit(g).collect()}
    assert rows[("web_hits_pt1", "total", None)] == (24, 4)
    assert rows[("web_hits_pt2", "total", None)] == (19, 8)
    assert rows[("client_profiles", "total", None)] == (8, 8)
    assert rows[("experiment_split", "total", None)] == (8, 8)
    assert rows[("experiment_split", "arm", "Control")] == (3, 3)
    assert rows[("experiment_split", "arm", "Test")] == (4, 4)
    assert rows[("experiment_split", "arm", "NA")] == (1, 1)


def test_enriched_ranks_and_bounds(g):
    e = cohort.enriched_hits(g)
    assert e.count() == 41

    def ranks(v):
        return sorted(r.visit_rank for r in e.where(f"visit_id = '{v}'").collect())

    assert ranks("f") == [1, 2, 2, 4, 5]
    assert ranks("k") == [1]
    arms = {r.variation: r.n for r in e.groupBy("variation").agg(F.count_distinct("client_id").alias("n")).collect()}
    assert arms == {"Control": 3, "Test": 4, "NA": 1, None: 1}
    cov = quality.date_coverage(cohort.period_hits(g.hit_parts)).first()
    assert (cov.min_dte, cov.max_dte) == (date(2017, 3, 15), date(2017, 4, 30))
    assert [r.client_id for r in quality.clients_missing_profile(e).collect()] == [5]


def test_shared_visitors_and_cohort(g):
    shared = cohort.shared_visitors(cohort.period_hits(g.hit_parts))
    assert [r.visitor_id for r in shared.collect()] == ["d1"]
    assert cohort.shared_visitor_count(shared).first().visitor_id_ct_dis == 1
    c = cohort.cohort_hits(g)
    assert c.count() == 38 and c.select("client_id").distinct().count() == 6
    assert cohort.cohort_hits_unshared(g).count() == 32


def test_cohort_summary_averages(g):
    rows = summary.cohort_summary(cohort.cohort_hits(g)).where("summary_stat = 'average'").collect()
    got = {r.variation: (r.clnt_tenure_yr, r.clnt_age, r.num_accts, r.bal, r.calls_6_mnth, r.logons_6_mnth) for r in rows}
    assert got == {"Control": (7, 50, 2, 2000, 2, 4), "Test": (4, 40, 2, 700, 3, 6)}


def test_visit_days_and_funnels(g):
    counts = funnel.visit_step_counts(cohort.cohort_hits(g, with_rank=False))
    flags = funnel.visit_step_flags(counts)
    assert counts.count() == 11 and flags.count() == 11
    zero = flags.where("visit_id = 'l' OR (visit_id = 'e' AND dte = DATE'2017-03-16')").collect()
    assert len(zero) == 2 and all(r.cmpltd_p1_start == 0 and r.cmpltd_pg5_confirm == 0 for r in zero)
    assert funnel.client_day_funnel(flags).count() == 31
    period = {(r.variation, r.pg): (r.sum_sessions, r.sum_sessions_prior_step, r.sum_sessions_startpg) for r in funnel.period_funnel(flags).collect()}
    pgs = ["1-start", "2-step1", "3-step2", "4-step3", "5-confirm"]
    assert [period[("Control", p)] for p in pgs] == [(5, 0, 5), (3, 5, 5), (2, 3, 5), (2, 2, 5), (2, 2, 5)]
    assert [period[("Test", p)] for p in pgs] == [(4, 0, 4), (4, 4, 4), (3, 4, 4), (3, 3, 4), (3, 3, 4)]
    daily = funnel.daily_funnel(flags).collect()
    assert len(daily) == 18
    by = {}
    for r in sorted(daily, key=lambda r: r.pg):
        by.setdefault((r.dte, r.variation), []).append(r.sum_sessions)
    assert by[(date(2017, 3, 15), "Control")] == [2, 2, 2, 2, 2]
    assert by[(date(2017, 3, 15), "Test")] == [2, 2, 1, 1, 1]
    assert by[(date(2017, 3, 16), "Control")] == [2, 1]
    assert by[(date(2017, 3, 16), "Test")] == [2, 2, 2, 2, 2]
    assert by[(date(2017, 4, 30), "Control")] == [1]


def test_starter_and_completer_summaries(g):
    flags = flags_of(g)
    starters = {r.variation: r.client_dis_ct for r in summary.starter_summary(flags).where("summary_stat = 'distinct count'").collect()}
    assert starters == {"Control": 3, "Test": 2}
    comp = {r.summary_stat: r for r in summary.completer_summary(flags).where("variation = 'Control'").collect()}
    assert comp["distinct count"].client_dis_ct == 2 and comp["distinct count"].bal == 0
    assert (comp["minimum"].clnt_tenure_yr, comp["minimum"].clnt_age, comp["minimum"].bal) == (5, 30, 1000)
    a = comp["average"]
    assert (a.clnt_tenure_yr, a.clnt_age, a.num_accts, a.bal, a.calls_6_mnth, a.logons_6_mnth) == (7, 40, 2, 2000, 1, 5)
    s = comp["stdev"]
    assert [round(v, 4) for v in (s.clnt_tenure_yr, s.clnt_age, s.num_accts, s.bal, s.calls_6_mnth, s.logons_6_mnth)] == [
        3.5355, 14.1421, 0.7071, 1414.2136, 0.7071, 2.1213,
    ]


def test_abandoned_page_views(g):
    rows = sorted((r.client_id, r.process_step, r.process_step_ct) for r in abandonment.abandoned_page_views(cohort.cohort_hits(g)).collect())
    assert rows == [(1, "start", 1), (2, "help", 1), (2, "start", 1), (2, "step_1", 1), (8, "step_1", 1), (9, "start", 1)]


def test_hits_without_a_visit_confirm_nothing(spark, g):
    extra = [(1, "d1", None, "confirm", datetime(2017, 3, 20, 10, 0, 0)), (9, "d9", "m", None, datetime(2017, 3, 16, 17, 0, 5))]
    found = {tuple(r) for r in abandonment.abandoned_page_views(cohort.cohort_hits(golden_inputs(spark, extra_hits=extra))).collect()}
    assert found == {tuple(r) for r in abandonment.abandoned_page_views(cohort.cohort_hits(g)).collect()} | {(9, "Control", None, 0)}


def test_unknown_visitors_are_not_shared(spark, g):
    extra = [(c, None, "n", "start", datetime(2017, 3, 20, 10, 0, 0)) for c in (1, 2)]
    assert cohort.cohort_hits_unshared(golden_inputs(spark, extra_hits=extra)).count() == cohort.cohort_hits_unshared(g).count() == 32
    alone = {v: hits for v, hits in VISITS.items() if v != "j"}  # the only visit on another client's device
    assert cohort.cohort_hits_unshared(golden_inputs(spark, visits=alone, extra_hits=extra)).count() == 40


def test_not_in_keeps_the_rules_for_nulls(spark):
    given = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    for keys, want in (([], {"a", "b", None}), (["a"], {"b"}), (["a", None], set()), ([None], set())):
        found = cohort.not_in(given, "v", spark.createDataFrame([(k,) for k in keys], "k string"), "k")
        assert {r.v for r in found.collect()} == want


def test_summary_options(g):
    out = summary.profile_summary(summary.profile_population(cohort.cohort_hits(g)), truncate_means=False, filler=None)
    rows = {(r.variation, r.summary_stat): r for r in out.collect()}
    assert rows[("Control", "distinct count")].bal is None
    assert rows[("Control", "minimum")].client_dis_ct is None
    assert abs(rows[("Control", "average")].clnt_tenure_yr - 22 / 3) < 1e-12


def test_unique_clients_skip_keeps_result(g):
    counts = funnel.visit_step_counts(cohort.cohort_hits(g, with_rank=False))
    a = sorted(map(tuple, funnel.visit_step_flags(counts).collect()))
    b = sorted(map(tuple, funnel.visit_step_flags(counts, assume_unique_clients=True).collect()))
    assert a == b


# Made-up visits: client 1 abandons twice on 03-15 and completes on 03-18, then
# abandons again for good; client 3 abandons after completing the same day and
# completes the next day, and its last visit crosses midnight.
REVISIT_VISITS = {
    "r1": (1, "d1", "2017-03-15 10:00:00", [("start", 0), ("step_1", 10)], 1),
    "r2": (1, "d1", "2017-03-15 12:00:00", [("start", 0)], 2),
    "r3": (1, "d1", "2017-03-18 09:00:00", [("start", 0), ("step_1", 5), ("step_2", 9), ("step_3", 12), ("confirm", 20)], 1),
    "r4": (1, "d1", "2017-03-20 09:00:00", [("start", 0)], 1),
    "r5": (3, "d3", "2017-03-16 08:00:00", [("start", 0), ("step_1", 5), ("step_2", 9), ("step_3", 12), ("confirm", 20)], 1),
    "r6": (3, "d3", "2017-03-16 10:00:00", [("start", 0), ("step_1", 4)], 1),
    "r7": (3, "d3", "2017-03-17 10:00:00", [("step_1", 0), ("start", 5), ("step_3", 9), ("step_2", 12), ("confirm", 20)], 2),
    "r9": (3, "d3", "2017-03-17 23:59:50", [("start", 0), ("step_1", 20)], 2),
    "r8": (9, "d9", "2017-03-20 09:00:00", [("start", 0)], 1),
    "r10": (6, "d6", "2017-03-15 09:00:00", [("start", 0)], 1),
    "r11": (5, "d5", "2017-03-15 09:00:00", [("start", 0)], 1),
}


def test_revisit_after_abandon(spark):
    copy = (1, "d1", "r1", "start", datetime(2017, 3, 15, 10, 0, 0))
    conflicting = (1, 5, 64, 30.0, "F", 2, 1070.0, 1, 4)
    inputs = golden_inputs(spark, visits=REVISIT_VISITS, extra_hits=[copy], extra_profiles=[conflicting])
    rows = {r.variation: tuple(r)[1:] for r in abandonment.revisit_after_abandon(cohort.cohort_hits(inputs, with_rank=False)).collect()}
    assert rows == {"Control": (4, 2, 0.5, 3.0), "Test": (2, 1, 0.5, 1.0)}
