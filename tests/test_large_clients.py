"""One busy client, many files: the work stays spread over tasks and in few passes."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pathlens.functions.ranking import rank_by_time
from pathlens.operators import cohort, funnel, sessions
from pathlens.plans import jobs, versions
from pathlens.sources.readers import Inputs
from pathlens.sources.schemas import HIT_SCHEMA, PROFILE_SCHEMA, SPLIT_SCHEMA
from pathlens.streaming import hits as hits_stream
from tests.golden import golden_inputs

STEPS = ("start", "step_1", "step_2", "step_3", "confirm")
#: Jobs that join whole hits to the dimensions.
JOBS = (
    "lift_by_phase",
    "client_day_funnel",
    "funnel_by_segment",
    "completion_propensity_model",
    "segment_uplift_model",
    "experiment_length_plan",
    "funnel_on_client_sample",
    "completion_rate_test",
    "cumulative_daily_test",
    "daily_completion_rate",
    "daily_funnel",
    "funnel_by_tenure_band",
    "funnel_conversion_rates",
    "period_funnel",
    "period_funnel_normalized_labels",
    "weekly_completion_trend",
    "funnel_first_vs_return_days",
    "visit_step_flags",
)


@pytest.fixture(scope="module")
def busy(spark):
    """A client with one complete visit on each of 30 days, and one with a single visit (both made up).

    Nothing is broadcast, as with tables of full size.
    """
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    first = datetime(2017, 3, 10, 9)
    rows = [(1, "d1", f"v{day}", step, first + timedelta(days=day, seconds=i)) for day in range(30) for i, step in enumerate(STEPS)]
    rows += [(2, "d2", "w", "start", datetime(2017, 3, 20, 9))]
    return Inputs(
        hits_pt1=spark.createDataFrame(rows, HIT_SCHEMA).coalesce(1),
        hits_pt2=spark.createDataFrame([], HIT_SCHEMA),
        split=spark.createDataFrame([(1, "Test"), (2, "Control")], SPLIT_SCHEMA),
        profiles=spark.createDataFrame([(1, 5, 64, 30.0, "F", 2, 1000.0, 1, 4), (2, 5, 64, 30.0, "F", 2, 1000.0, 1, 4)], PROFILE_SCHEMA),
    )


def _tasks(df) -> int:
    return df.where("client_id = 1").select(F.spark_partition_id().alias("task")).distinct().count()


def test_hits_of_a_busy_client_are_dealt_over_tasks(busy):
    hits = cohort.cohort_hits(busy, with_rank=False)
    assert hits.where("client_id = 1").count() == 25 * len(STEPS)
    assert _tasks(hits) > 1


def test_visit_days_of_a_busy_client_are_dealt_over_tasks(busy):
    flags = funnel.visit_step_flags(funnel.visit_step_counts(cohort.cohort_hits(busy, with_rank=False)))
    assert flags.where("client_id = 1").count() == 25
    assert _tasks(flags) > 1
    assert _tasks(funnel.client_day_funnel(flags)) > 1


def _hit_folder(spark, path: str, files: int) -> str:
    inputs = golden_inputs(spark)
    for name, part in (("web_hits_pt1", inputs.hits_pt1), ("web_hits_pt2", inputs.hits_pt2)):
        part.repartition(files).write.parquet(f"{path}/{name}.parquet")
    inputs.split.write.parquet(f"{path}/experiment_split.parquet")
    inputs.profiles.write.parquet(f"{path}/client_profiles.parquet")
    return path


def test_completed_visits_of_many_files_take_few_passes(spark, scratch_dir):
    out = hits_stream.stream_completed_visits(spark, _hit_folder(spark, f"{scratch_dir}/in", 5))
    assert versions.commits(spark, out).count() == hits_stream.BACKLOG_BATCHES
    rows = hits_stream.read_latest(spark, out, "variation string, dte date, confirmed_visits bigint").collect()
    assert sorted((r.variation, str(r.dte), r.confirmed_visits) for r in rows) == [
        ("Control", "2017-03-15", 2), ("Test", "2017-03-15", 1), ("Test", "2017-03-16", 3),
    ]


def test_streamed_funnel_of_many_files_takes_few_passes(spark, scratch_dir):
    out = hits_stream.stream_period_funnel(spark, _hit_folder(spark, f"{scratch_dir}/in", 5))
    assert versions.commits(spark, out).count() == hits_stream.BACKLOG_BATCHES
    rows = hits_stream.read_latest(spark, out, "variation string, pg string, sum_sessions bigint").orderBy("variation", "pg").collect()
    assert [r.sum_sessions for r in rows] == [5, 3, 2, 2, 2, 4, 4, 3, 3, 3]


def test_streams_go_on_with_new_files_only(spark, scratch_dir):
    folder = _hit_folder(spark, f"{scratch_dir}/in", 5)
    out = hits_stream.stream_period_funnel(spark, folder)
    hits_stream.stream_hit_ingest(spark, folder)
    # Made-up later hits: the same visits under new ids.
    later = golden_inputs(spark).hits_pt1.withColumn("visit_id", F.concat("visit_id", F.lit("-later")))
    later.coalesce(1).write.mode("append").parquet(f"{folder}/web_hits_pt1.parquet")
    assert hits_stream.stream_period_funnel(spark, folder) == out
    assert versions.commits(spark, out).count() == hits_stream.BACKLOG_BATCHES + 1
    streamed = hits_stream.read_latest(spark, out, "variation string, pg string, sum_sessions bigint")
    batch = funnel.period_funnel(jobs.visit_step_flags(spark, folder)).select(*streamed.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    landed = jobs.streaming_hit_ingest(spark, folder)
    assert landed.count() == spark.read.parquet(f"{folder}/web_hits_pt*.parquet").count()


def test_sessions_go_on_past_midnight(spark):
    at = lambda *t: datetime(2017, 3, *t)
    rows = [
        (1, "d1", "a", "start", at(15, 23, 50)), (1, "d1", "a", "step_1", at(16, 0, 10)), (1, "d1", "b", "start", at(16, 0, 10)),
        (1, "d1", None, "start", at(16, 0, 41)), (1, "d1", "a", "start", at(16, 0, 41)),
    ]
    inputs = golden_inputs(spark, visits={"z": (2, "d2", "2017-03-15 10:00:00", [("start", 0)], 1)}, extra_hits=rows)
    found = sessions.inferred_sessions(inputs)
    assert sorted(tuple(r) for r in found.where("visitor_id = 'd1'").collect()) == [
        ("d1", 1, at(15, 23, 50), at(16, 0, 10), 3, 2), ("d1", 2, at(16, 0, 41), at(16, 0, 41), 2, 1),
    ]
    # Whole hits move by visitor and day only, never again by their exact time.
    assert "date_time" not in "".join(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line)


def test_ranks_of_an_hour_share_a_task(spark):
    rows = [(1, "d", "v", "start", datetime(2017, 3, 15, 9, minute)) for minute in range(40)]
    ranked = rank_by_time(spark.createDataFrame(rows, HIT_SCHEMA), "visit_id", "date_time", "r")
    assert sorted(r.r for r in ranked.collect()) == list(range(1, 41))
    assert _tasks(ranked) == 1


class Joined(Exception):
    """Ends a job at its join with the dimensions."""


@pytest.mark.parametrize("job", JOBS)
def test_job_joins_dimensions_by_client_and_day(spark, data_root, monkeypatch, job):
    attach = cohort.attach_dimensions

    def joined(*tables):
        raise Joined(attach(*tables))

    monkeypatch.setattr(cohort, "attach_dimensions", joined)
    with pytest.raises(Joined) as found:
        getattr(jobs, job)(spark, str(data_root / "sf0.001"))
    plan = found.value.args[0]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(client_id#\d+L, dte#\d+, \d+\), REPARTITION_BY_NUM", plan)
