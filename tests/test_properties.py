"""Laws on random small logs with ties, copies, NULL keys and visits across midnight."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pathlens.functions.ranking import rank_by_time
from pathlens.sources.readers import Inputs
from pathlens.sources.schemas import HIT_SCHEMA, PROFILE_SCHEMA, SPLIT_SCHEMA

STEPS = ["start", "step_1", "step_2", "step_3", "confirm", "help", None]


def random_log(seed: int, visits: int = 60):
    rng = random.Random(seed)
    hits = []
    for v in range(visits):
        client = rng.randint(1, 15)
        visitor = None if rng.random() < 0.05 else f"d{client if rng.random() < 0.9 else rng.randint(1, 15)}"
        visit = None if rng.random() < 0.03 else f"v{v}"
        t = datetime(2017, 3, 15) + timedelta(days=rng.randint(0, 5), hours=rng.choice([10, 23]), minutes=rng.randint(0, 59))
        for _ in range(rng.randint(1, 9)):
            t += timedelta(seconds=rng.choice([0, 0, 1, 7, 30, 65, 400]), microseconds=rng.choice([0, 0, 500000]))
            row = (client if rng.random() > 0.02 else None, visitor, visit, rng.choice(STEPS[:5] * 3 + STEPS[5:]), t)
            hits.append(row)
            if rng.random() < 0.08:
                hits.append(row)
    split = [(c, "Control" if c % 2 else "Test") for c in range(1, 14)] + [(3, "Test")]
    profiles = [(c, c % 7, c % 7 * 12, 30.0 + c, "F", 1 + c % 3, 100.0 * c, c % 4, c % 5) for c in range(1, 15)]
    profiles.append((4, 1, 12, None, "M", 1, 10.0, 0, 0))
    return hits, split, profiles


def make_inputs(spark, hits, split, profiles, cut=0.5, seed=0):
    rng = random.Random(seed)
    first = [rng.random() < cut for _ in hits]
    p1 = [h for h, f in zip(hits, first) if f]
    p2 = [h for h, f in zip(hits, first) if not f]
    return Inputs(
        spark.createDataFrame(p1, HIT_SCHEMA),
        spark.createDataFrame(p2, HIT_SCHEMA),
        spark.createDataFrame(split, SPLIT_SCHEMA),
        spark.createDataFrame(profiles, PROFILE_SCHEMA),
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_equals_plain_window(spark, seed):
    hits, _, _ = random_log(seed)
    df = spark.createDataFrame(hits, HIT_SCHEMA)
    ours = rank_by_time(df, "visit_id", "date_time", "r")
    plain = df.withColumn("r", F.rank().over(Window.partitionBy("visit_id").orderBy("date_time")))
    key = ["client_id", "visitor_id", "visit_id", "process_step", "date_time", "r"]
    assert sorted(map(tuple, ours.select(*key).collect()), key=str) == sorted(map(tuple, plain.select(*key).collect()), key=str)
