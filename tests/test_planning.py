"""The repaired log and the next experiment's plan against DuckDB statements, plain Python and their laws."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pathlens.operators import planning
from pathlens.plans import jobs
from pathlens.sources import ingest
from pathlens.sources.readers import load_inputs
from pathlens.sources.schemas import HIT_COLUMNS, HIT_SCHEMA, PROFILE_SCHEMA
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "repaired_hit_log": (jobs.repaired_hit_log, ingest.REPAIRED_HIT_LOG_SQL),
    "experiment_length_plan": (jobs.experiment_length_plan, planning.EXPERIMENT_LENGTH_PLAN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_statement(spark, data_root, name, folder):
    job, sql = CASES[name]
    found = job(spark, str(data_root / folder))
    columns, want = duckdb_rows(str(data_root / folder), sql)
    assert found.columns == columns
    assert_same_rows(found.collect(), want, columns)


def with_hits(spark, data_root, rows, **others):
    """The small inputs with made-up hits, dealt over both files."""
    frame = lambda part: spark.createDataFrame(part, HIT_SCHEMA)
    return replace(load_inputs(spark, str(data_root / "sf0.001")), hits_pt1=frame(rows[::2]), hits_pt2=frame(rows[1::2]), **others)


def test_repair(spark, data_root):
    t = datetime(2017, 4, 1)
    rows = [
        (1, "a", "v", "start", t), (None, "x" * 65, "v", " Start\t", t), (1, "a", "v", None, None),  # one hit twice
        (1, "a", "w", "start", t), (2, None, "w", "other ", t), (None, "a", "w", "confirm", t),  # two clients: who is missing stays open
        (None, None, None, "step_1", t), (3, "c", None, "step_1", t), (None, "y" * 64, "u", "", t),
    ]
    repaired = ingest.repaired_hits(with_hits(spark, data_root, rows))
    assert Counter(map(tuple, repaired.collect())) == Counter([
        (1, "a", "v", "start", t, 2, True), (1, "a", "v", None, None, 1, False),
        (1, "a", "w", "start", t, 1, False), (2, "a", "w", "other ", t, 1, True), (None, "a", "w", "confirm", t, 1, False),
        (None, None, None, "step_1", t, 1, False), (3, "c", None, "step_1", t, 1, False), (None, "y" * 64, "u", "", t, 1, False),
    ])


def test_repairing_twice_changes_nothing(spark, data_root):
    inputs = load_inputs(spark, str(data_root / "odd"))
    once = ingest.repaired_hits(inputs).checkpoint()
    assert once.agg(F.sum("source_rows")).first()[0] == inputs.hits_pt1.count() + inputs.hits_pt2.count()
    again = ingest.repaired_hits(replace(inputs, hits_pt1=once.select(*HIT_COLUMNS), hits_pt2=inputs.hits_pt2.limit(0)))
    assert again.where("repaired OR source_rows > 1").isEmpty() and again.count() == once.count()


def test_whole_length_has_the_error_of_the_scorecard(spark, data_root):
    d = str(data_root / "sf0.01")
    plan = jobs.experiment_length_plan(spark, d).orderBy("days").collect()
    card = {r.metric: r for r in jobs.experiment_scorecard(spark, d).collect()}
    assert plan[-1].std_error == pytest.approx(card["completion_rate"].std_error)
    assert [r.days for r in plan] == list(range(1, 48))
    assert all(a.control_clients <= b.control_clients and a.test_clients <= b.test_clients for a, b in zip(plan, plan[1:]))


def plain_units(rows):
    """Unit of every client by merging clients of one visitor."""
    unit = {r[0]: r[0] for r in rows if r[0] is not None}
    by_visitor = defaultdict(set)
    for client, visitor, *_ in rows:
        if client is not None and visitor is not None:
            by_visitor[visitor].add(client)
    for _ in unit:
        for clients in by_visitor.values():
            low = min(unit[c] for c in clients)
            for c in clients:
                unit[c] = low
    return unit


def test_next_split(spark, data_root):
    rnd = random.Random(3)
    t = datetime(2017, 4, 1)
    rows = [(rnd.randrange(400), f"d{rnd.randrange(900)}", "v", rnd.choice(["confirm", "start", "Confirm"]), t) for _ in range(700)]
    rows += [(None, "d1", "v", "confirm", t), (7, None, "v", "start", t)]
    profiles = [(c, 1, 12, None if c % 10 == 0 else 40.0, "F", 1, 1.0, 0, 0) for c in range(500) if c % 7]
    inputs = with_hits(spark, data_root, rows, profiles=spark.createDataFrame(profiles + profiles[:50], PROFILE_SCHEMA))
    found = planning.next_experiment_split(inputs).collect()
    unit, confirmed = plain_units(rows), {r[0] for r in rows if r[3] == "confirm"}
    assert {r.client_id: (r.unit_id, r.confirmed_before) for r in found} == {p[0]: (unit.get(p[0], p[0]), p[0] in confirmed) for p in profiles if p[3]}
    assert len(found) == len({r.client_id for r in found})

    arms, members = defaultdict(set), defaultdict(list)
    for r in found:
        arms[r.unit_id].add(r.variation)
        members[r.unit_id].append(r.confirmed_before)
    kinds = defaultdict(Counter)
    for u, own in arms.items():
        (arm,) = own
        kinds[len(members[u]), sum(members[u])][arm] += 1
    assert len(kinds) > 3 and all(abs(n["Control"] - n["Test"]) <= 1 for n in kinds.values())

    arm_of = lambda given, seed: {r.client_id: r.variation for r in planning.next_experiment_split(given, seed=seed).collect()}
    first = {r.client_id: r.variation for r in found}
    rnd.shuffle(rows)
    assert arm_of(with_hits(spark, data_root, rows + rows[:99], profiles=inputs.profiles), 1) == first
    changed = sum(first[c] != arm for c, arm in arm_of(inputs, 2).items())
    assert 0.3 < changed / len(first) < 0.7
