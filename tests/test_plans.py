"""Plan shape: filters reach the scan, columns are pruned, no Python on core paths."""

from collections import Counter

from pyspark.sql import functions as F

from pathlens.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_to_the_scan(spark, data_root):
    plan = plan_of(jobs.visit_step_counts(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time,2017-03-15T00:00)" in plan


def test_core_paths_have_no_python(spark, data_root):
    d = str(data_root / "sf0.001")
    for name in ("period_funnel", "daily_funnel", "strict_paths", "completion_time", "cohort_summary", "abandoned_page_views"):
        df = getattr(jobs, name)(spark, d)
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_funnel_reads_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.shared_visitors(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<client_id:bigint,visitor_id:string,date_time:timestamp_ntz>" in plan


def test_views_publish_twice_and_drop(spark, data_root):
    from pathlens.plans.publish import drop_view

    d = str(data_root / "sf0.001")
    first = jobs.cohort_hits(spark, d).count()
    again = jobs.cohort_hits(spark, d)
    assert spark.table("cohort_hits").count() == first == again.count()
    assert drop_view(spark, "cohort_hits")
    assert not spark.catalog.tableExists("cohort_hits")


def test_hit_table_prunes_date_partitions(spark, data_root):
    from pathlens.operators import cohort, funnel
    from pathlens.sources.readers import inputs_from_hit_log

    d = str(data_root / "sf0.01")
    log = jobs.ingest_hit_log(spark, d)
    inputs = inputs_from_hit_log(spark, log, d)
    flags = funnel.visit_step_flags(funnel.visit_step_counts(cohort.cohort_hits(inputs, with_rank=False)))
    result = funnel.period_funnel(flags)
    assert "PartitionFilters: [isnotnull(hit_date" in plan_of(result)
    direct = funnel.period_funnel(
        funnel.visit_step_flags(funnel.visit_step_counts(cohort.cohort_hits(jobs.load_inputs(spark, d), with_rank=False)))
    )
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, direct.collect()))


def test_hot_client_is_split_where_dimensions_are_too_large_to_broadcast(spark, data_root):
    d = str(data_root / "sf0.01")
    large = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }.items():
        large.conf.set(key, value)
    for job in (jobs.visit_step_counts, jobs.cohort_hits):
        split = job(large, d)
        tasks = split.select("*", F.spark_partition_id().alias("task")).collect()
        assert "SortMergeJoin" in plan_of(split), job.__name__
        hot, _ = Counter(r.client_id for r in tasks).most_common(1)[0]
        dealt = Counter(r.task for r in tasks if r.client_id == hot)
        assert len(dealt) > 16 and max(dealt.values()) < sum(dealt.values()) / 4, job.__name__
        assert Counter(r[:-1] for r in tasks) == Counter(map(tuple, job(spark, d).collect()))
