"""Outcomes, journeys and robustness against DuckDB statements, plain Python and their laws."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathlens.operators import journeys
from pathlens.plans import jobs
from pathlens.spec import FLAG_COLS, MEASURES6


def clients(spark, rows):
    return spark.createDataFrame(rows, "metric string, variation string, y long, d long")


def flag_rows(rows):
    """Visit-days of made-up clients: client, arm, day of the period, completed, six measures."""
    for client, arm, day, done, *measures in rows:
        yield (client, arm, date(2017, 3, 15) + timedelta(day), *measures, 1, int(done), int(done), int(done), int(done))


FLAG_SCHEMA = "client_id long, variation string, dte date, " + ", ".join(f"{m} double" for m in MEASURES6) + ", " + ", ".join(f"{f} int" for f in FLAG_COLS)


def plain_lift(rows):
    best = {}
    for client, arm, _, done, *measures in rows:
        best[client, arm, *measures] = max(done, best.get((client, arm, *measures), False))
    x = np.array([[1.0, key[1] == "Test", *key[2:]] for key in best], float)
    y = np.array(list(best.values()), float)
    inverse = np.linalg.inv(x.T @ x)
    b = inverse @ x.T @ y
    e = y - x @ b
    return b[1], math.sqrt((inverse @ (x.T * e**2) @ x @ inverse)[1, 1] * len(y) / (len(y) - 8))


def test_phases(spark, data_root):
    d = str(data_root / "sf0.01")
    phases = {r.phase: r for r in jobs.lift_by_phase(spark, d).collect()}
    whole, card = jobs.completion_rate_test(spark, d).first(), {r.metric: r for r in jobs.experiment_scorecard(spark, d).collect()}
    during = phases["during"]
    assert set(phases) == {"before", "during", "after"}
    assert tuple(during)[1:8] == pytest.approx((whole.n_control, whole.x_control, whole.n_test, whole.x_test, whole.rate_control, whole.rate_test, whole.lift))
    assert during.std_error == pytest.approx(card["completion_rate"].std_error)
    assert phases["before"].lift_change == 0 and phases["after"].lift_change == pytest.approx(phases["after"].lift - phases["before"].lift)


def test_journeys_of_one_client_are_those_of_the_full_result(spark, data_root):
    d = str(data_root / "sf0.01")
    whole = jobs.client_journeys(spark, d).checkpoint()
    some = [r.client_id for r in whole.where("path_complete AND client_id <> 600001").select("client_id").distinct().orderBy("client_id").limit(1).collect()]
    for client in [600001, *some]:
        want = Counter(map(tuple, whole.where(F.col("client_id") == client).collect()))
        assert want and Counter(map(tuple, jobs.client_journeys(spark, d, client).collect())) == want
    assert whole.where("in_cohort AND process_step = 'start' AND path_step IS DISTINCT FROM 1").isEmpty()


def test_robustness_as_is_is_the_period_funnel(spark, data_root):
    d = str(data_root / "sf0.001")
    rule = jobs.readout_robustness(spark, d).where("rule = 'as_is'").first()
    whole = jobs.completion_rate_test(spark, d).first()
    assert (rule.n_control, rule.x_control, rule.n_test, rule.x_test) == (whole.n_control, whole.x_control, whole.n_test, whole.x_test)
