"""Streams, incremental loads and the readout job: final state equals the batch result."""

from pathlens.operators import funnel
from pathlens.plans import jobs
from pathlens.streaming import hits as hits_stream
from pathlens.streaming import incremental
from tests.compare import assert_same_rows, duckdb_rows


def _check(df, data_dir, sql):
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols)


def test_streaming_ingest_lands_every_row_once_and_restarts(spark, data_root):
    d = str(data_root / "odd")
    _check(jobs.streaming_hit_ingest(spark, d), d, hits_stream.STREAMED_HITS_SQL)
    # A second run resumes from the checkpoint: nothing new, nothing repeated.
    _check(jobs.streaming_hit_ingest(spark, d), d, hits_stream.STREAMED_HITS_SQL)


def test_streaming_funnel_equals_batch_funnel(spark, data_root):
    d = str(data_root / "odd")
    _check(jobs.streaming_period_funnel(spark, d), d, funnel.PERIOD_FUNNEL_SQL)
    _check(jobs.streaming_period_funnel(spark, d), d, funnel.PERIOD_FUNNEL_SQL)


def test_streaming_completed_visits(spark, data_root):
    d = str(data_root / "odd")
    _check(jobs.streaming_completed_visits(spark, d), d, hits_stream.COMPLETED_VISITS_SQL)


def test_incremental_load_is_exactly_once(spark, data_root):
    d = str(data_root / "odd")
    _check(jobs.incremental_hit_load(spark, d), d, incremental.LOADED_HITS_SQL)
    _check(jobs.incremental_hit_load(spark, d), d, incremental.LOADED_HITS_SQL)


def test_interrupted_load_is_redone_without_doubles(spark, data_root, tmp_path):
    d = str(data_root / "odd")
    store = str(tmp_path / "store")
    hits = spark.read.parquet(f"{d}/web_hits_pt1.parquet")
    # A load that wrote its rows but stopped before logging them.
    hits.selectExpr("*", "1 AS source_part", "'stopped' AS load_id", "to_date(date_time) AS hit_date").write.partitionBy(
        "source_part", "load_id", "hit_date"
    ).parquet(store)
    assert incremental.read_store(spark, store).count() == 0
    assert incremental.load_hit_batch(spark, store, "web_hits_pt1.parquet", 1, hits)
    assert not incremental.load_hit_batch(spark, store, "web_hits_pt1.parquet", 1, hits)
    assert incremental.read_store(spark, store).count() == hits.count()


def test_daily_upsert_equals_daily_funnel(spark, data_root):
    d = str(data_root / "odd")
    _check(jobs.daily_funnel_upsert(spark, d), d, funnel.DAILY_FUNNEL_SQL)


def test_readout_reports_each_result(spark, data_root):
    d = str(data_root / "sf0.01")
    report = {r.result_name: r.rows for r in jobs.experiment_readout_job(spark, d).collect()}
    assert len(report) == 14
    for name in ("period_funnel", "daily_funnel", "strict_paths", "source_audit", "abandoned_page_views"):
        assert report[name] == getattr(jobs, name)(spark, d).count()
    again = {r.result_name: r.rows for r in jobs.experiment_readout_job(spark, d).collect()}
    assert again == report
