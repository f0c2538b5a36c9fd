"""A small hand-worked experiment: eight clients, thirteen visits (all made up)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pathlens.sources.readers import Inputs
from pathlens.sources.schemas import HIT_SCHEMA, PROFILE_SCHEMA, SPLIT_SCHEMA

# client_id, variation, tenure years, tenure months, age, gender, accounts, balance, calls, logons
CLIENTS = [
    (1, "Control", 5, 64, 30.0, "F", 2, 1000.0, 1, 4),
    (2, "Control", 10, 125, 50.0, "M", 3, 3000.0, 2, 7),
    (3, "Test", 3, 40, 40.0, "U", 1, 500.0, 0, 3),
    (4, "Test", 8, 100, 60.0, "F", 2, 1500.0, 3, 6),
    (5, "Test", 2, 30, None, "M", 1, 200.0, 0, 1),
    (6, "NA", 4, 50, 35.0, "F", 1, 700.0, 1, 2),
    (8, "Test", 1, 15, 20.0, "M", 3, 100.0, 6, 9),
    (9, "Control", 7, 90, 70.0, "U", 2, 2000.0, 4, 2),
]

# visit: client, visitor, base time, [(step, seconds after base)], part
VISITS = {
    "a": (1, "d1", "2017-03-15 10:00:00", [("start", 0), ("step_1", 10), ("step_2", 30), ("step_3", 60), ("confirm", 100)], 1),
    "b": (2, "d2", "2017-03-15 11:00:00", [("start", 0), ("start", 5), ("step_1", 15), ("step_2", 25), ("step_3", 35), ("confirm", 56)], 1),
    "c": (2, "d2", "2017-03-16 09:00:00", [("start", 0), ("step_1", 10), ("help", 20)], 1),
    "d": (3, "d3", "2017-03-15 12:00:00", [("start", 0), ("step_2", 10), ("step_1", 20), ("step_3", 30), ("confirm", 40)], 1),
    "e": (4, "d4", "2017-03-15 23:59:00", [("start", 0), ("step_1", 30), ("step_2", 70), ("step_3", 100), ("confirm", 120)], 1),
    "f": (3, "d3", "2017-03-16 08:00:00", [("start", 0), ("step_1", 10), ("step_2", 10), ("step_3", 20), ("confirm", 30)], 2),
    "g": (4, "d4", "2017-03-16 13:00:00", [("start", 0), ("step_1", 10), ("step_2", 20), ("step_3", 30), ("confirm", 60), ("confirm", 60)], 2),
    "h": (1, "d1", "2017-04-30 23:59:59", [("start", 0), ("confirm", 1)], 2),
    "i": (5, "d5", "2017-03-15 14:00:00", [("start", 0)], 2),
    "j": (6, "d1", "2017-03-15 15:00:00", [("start", 0)], 2),
    "k": (7, "d7", "2017-03-14 23:59:59", [("start", 0), ("step_1", 1)], 2),
    "l": (8, "d8", "2017-03-16 16:00:00", [("step_1", 0)], 2),
    "m": (9, "d9", "2017-03-16 17:00:00", [("start", 0)], 2),
}


def hit_rows(visits=VISITS):
    parts = {1: [], 2: []}
    for visit, (client, visitor, base, steps, part) in visits.items():
        t0 = datetime.fromisoformat(base)
        for step, sec in steps:
            parts[part].append((client, visitor, visit, step, t0 + timedelta(seconds=sec)))
    return parts


def golden_inputs(spark, visits=VISITS, clients=CLIENTS, extra_hits=(), extra_profiles=()):
    parts = hit_rows(visits)
    parts[2] = parts[2] + list(extra_hits)
    split = [(c[0], c[1]) for c in clients]
    profiles = [(c[0], *c[2:]) for c in clients] + list(extra_profiles)
    return Inputs(
        hits_pt1=spark.createDataFrame(parts[1], HIT_SCHEMA),
        hits_pt2=spark.createDataFrame(parts[2], HIT_SCHEMA),
        split=spark.createDataFrame(split, SPLIT_SCHEMA),
        profiles=spark.createDataFrame(profiles, PROFILE_SCHEMA),
    )
