"""One job per analysis: ``job(spark, data_dir)`` reads the four inputs found in
``data_dir`` under their declared schemas and returns the result as a lazy
DataFrame. Jobs whose result is a named table or view publish it as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.operators import (
    abandonment,
    approximate,
    cohort,
    experiment,
    funnel,
    graph,
    journeys,
    models,
    moves,
    outcomes,
    paths,
    planning,
    quality,
    robustness,
    sessions,
    summary,
)
from pathlens.plans import readout
from pathlens.plans.publish import publish_view, write_table
from pathlens.session import checkpoint_dir
from pathlens.sources import ingest
from pathlens.sources.readers import HIT_PARTS, load_inputs, read_hits, table_path, union_hits
from pathlens.sources.schemas import HIT_COLUMNS
from pathlens.spec import DEFAULT_SPEC
from pathlens.streaming import hits as hits_stream
from pathlens.streaming import incremental, locations


def _flags(spark: SparkSession, data_dir: str, normalize_labels: bool = False) -> DataFrame:
    hits = cohort.cohort_hits(load_inputs(spark, data_dir), DEFAULT_SPEC, with_rank=False)
    return funnel.visit_step_flags(funnel.visit_step_counts(hits, DEFAULT_SPEC, normalize_labels))


def _prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.path_prefixes(cohort.cohort_hits(load_inputs(spark, data_dir)))


def enriched_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(cohort.enriched_hits(load_inputs(spark, data_dir)), "enriched_hits")


def cohort_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(cohort.cohort_hits(load_inputs(spark, data_dir)), "cohort_hits")


def cohort_hits_unshared(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.cohort_hits_unshared(load_inputs(spark, data_dir))


def shared_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.shared_visitors(cohort.period_hits(load_inputs(spark, data_dir).hit_parts))


def shared_visitor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.shared_visitor_count(shared_visitors(spark, data_dir))


def visit_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=False)
    return funnel.visit_step_counts(hits)


def visit_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flags(spark, data_dir)


def client_day_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.client_day_funnel(_flags(spark, data_dir))


def period_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(funnel.period_funnel(_flags(spark, data_dir)), "period_funnel")


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(funnel.daily_funnel(_flags(spark, data_dir)), "daily_funnel")


def period_funnel_normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.period_funnel(_flags(spark, data_dir, normalize_labels=True))


def funnel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_conversion_rates(funnel.period_funnel(_flags(spark, data_dir)))


def daily_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.daily_completion_rate(funnel.daily_funnel(_flags(spark, data_dir)))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.cohort_summary(cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=False))


def starter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.starter_summary(_flags(spark, data_dir))


def completer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.completer_summary(_flags(spark, data_dir))


def strict_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.strict_paths(_prefixes(spark, data_dir))


def completion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.completion_time(_prefixes(spark, data_dir))


def failed_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.failed_starts(_prefixes(spark, data_dir))


def abandoned_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=False)
    return abandonment.abandoned_page_views(hits)


def exit_step_of_abandoned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=False)
    return abandonment.exit_step_of_abandoned_visits(hits)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_audit(load_inputs(spark, data_dir))


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stage_audit(cohort.enriched_hits(load_inputs(spark, data_dir), with_rank=False))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_coverage(cohort.period_hits(load_inputs(spark, data_dir).hit_parts))


def clients_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clients_missing_profile(cohort.enriched_hits(load_inputs(spark, data_dir), with_rank=False))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dimension_key_audit(load_inputs(spark, data_dir))


def duplicate_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_hit_report(load_inputs(spark, data_dir))


def unknown_step_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_step_labels(load_inputs(spark, data_dir))


def orphan_hit_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_hit_clients(load_inputs(spark, data_dir))


def visit_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.visit_integrity_audit(load_inputs(spark, data_dir))


def daily_hit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_hit_volume(load_inputs(spark, data_dir))


def hourly_step_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hourly_step_volume(cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=False))


def top_clients_by_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_clients_by_hits(load_inputs(spark, data_dir))


def client_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the client dimension and the ids of conflicting clients as tables."""
    dim = write_table(quality.client_dimension(load_inputs(spark, data_dir)), "client_dimension")
    write_table(
        dim.where(F.col("split_conflict") | F.col("profile_conflict")).select("client_id", "split_conflict", "profile_conflict"),
        "client_dimension_conflicts",
    )
    return dim


def tied_hit_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tied_hit_visits(cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=False))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_volume_anomalies(load_inputs(spark, data_dir))


def ingest_hit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the tagged hit log as the table ``hit_log``, partitioned by ``hit_date``."""
    return write_table(ingest.tagged_hit_log(load_inputs(spark, data_dir)), "hit_log", partition_by=("hit_date",)).select(
        *HIT_COLUMNS, "hit_date", "source_part"
    )


def hit_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``validated_hits`` and ``quarantined_hits``; returns the quarantined rows."""
    reasoned = ingest.with_reason(union_hits(load_inputs(spark, data_dir).hit_parts))
    write_table(ingest.clean_hits(reasoned), "validated_hits")
    return write_table(ingest.quarantined_hits(reasoned), "quarantined_hits").select(*HIT_COLUMNS, "reason")


def step_time_on_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.step_time_on_path(_prefixes(spark, data_dir))


def completion_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.completion_time_percentiles(_prefixes(spark, data_dir))


def approx_completion_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.approx_completion_time_quantiles(_prefixes(spark, data_dir))


def _cohort(spark: SparkSession, data_dir: str, with_rank: bool = False) -> DataFrame:
    return cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=with_rank)


def step_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.step_transition_counts(_cohort(spark, data_dir))


def page_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.page_dwell_times(_cohort(spark, data_dir))


def backward_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.backward_steps(_cohort(spark, data_dir))


def step_absorption_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.step_absorption_probability(_cohort(spark, data_dir))


def completion_rate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.completion_rate_test(funnel.period_funnel(_flags(spark, data_dir)))


def cumulative_daily_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.cumulative_daily_test(funnel.daily_funnel(_flags(spark, data_dir)))


def weekly_completion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.weekly_completion_trend(funnel.daily_funnel(_flags(spark, data_dir)))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.sample_ratio_check(_cohort(spark, data_dir))


def arm_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.arm_balance_check(_cohort(spark, data_dir))


def client_completion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.client_completion_test(_flags(spark, data_dir))


def completion_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = _cohort(spark, data_dir)
    return experiment.completion_by_age_band(hits, funnel.visit_step_flags(funnel.visit_step_counts(hits)))


def client_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(experiment.client_outcomes(_cohort(spark, data_dir, with_rank=True)), "client_outcomes")


def visits_per_client_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.visits_per_client_histogram(_cohort(spark, data_dir))


def approx_daily_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_distinct_visitors(_cohort(spark, data_dir))


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.heavy_visitors(load_inputs(spark, data_dir))


def approx_median_balance_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_median_balance_by_arm(_cohort(spark, data_dir))


def funnel_on_client_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    heavy = F.col("client_id").isin(approximate.heaviest_clients(inputs))
    sampled = approximate.sample_inputs(inputs, heavy | approximate.client_sample_filter(fraction))
    flags = funnel.visit_step_flags(funnel.visit_step_counts(cohort.cohort_hits(sampled, with_rank=False)))
    return approximate.estimated_funnel(flags, heavy, fraction)


def completion_lift_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    status = experiment.client_status(_flags(spark, data_dir)).where(F.col("started"))
    return approximate.completion_lift_bootstrap(status)


def inferred_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.inferred_sessions(load_inputs(spark, data_dir))


def shared_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.shared_device_components(load_inputs(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.client_segments(_cohort(spark, data_dir))


def _starter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = _cohort(spark, data_dir)
    status = experiment.client_status(funnel.visit_step_flags(funnel.visit_step_counts(hits)))
    checkpoint_dir(spark)
    return models.starter_table(hits, status).checkpoint()


def completion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.completion_propensity_model(_starter_table(spark, data_dir))


def segment_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.segment_uplift_model(_starter_table(spark, data_dir))


def experiment_readout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readout.run_readout(spark, data_dir)


def _hit_files(data_dir: str) -> list[tuple[str, int]]:
    return [(table_path(data_dir, name), i) for i, name in enumerate(HIT_PARTS, start=1)]


def incremental_hit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the second file, then the first, then the first again; each lands once."""
    store = locations.table_path(spark, "hit_store", data_dir)
    files = _hit_files(data_dir)
    return incremental.load_hit_files(spark, store, [files[1], files[0], files[0]])


def daily_funnel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies each hit file as a batch (one of them twice) to the daily funnel table."""
    inputs = load_inputs(spark, data_dir)
    store = locations.table_path(spark, "upsert_hit_store", data_dir)
    table = locations.table_path(spark, "daily_funnel_upsert", data_dir)
    for path, part in [*_hit_files(data_dir)[::-1], _hit_files(data_dir)[1]]:
        batch = read_hits(spark, path)
        incremental.load_hit_batch(spark, store, path.rsplit("/", 1)[-1], part, batch)
        incremental.upsert_daily_funnel(spark, store, table, batch, inputs.split, inputs.profiles)
    return incremental.read_daily_funnel(spark, table)


def streaming_hit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits_stream.read_landed_hits(spark, hits_stream.stream_hit_ingest(spark, data_dir))


def streaming_period_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    out = hits_stream.stream_period_funnel(spark, data_dir)
    return hits_stream.read_latest(
        spark, out, "variation string, pg string, sum_sessions bigint, sum_sessions_prior_step bigint, sum_sessions_startpg bigint"
    )


def streaming_completed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    out = hits_stream.stream_completed_visits(spark, data_dir)
    return hits_stream.read_latest(spark, out, "variation string, dte date, confirmed_visits bigint")


def funnel_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by_tenure_band(_flags(spark, data_dir))


def completion_time_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.completion_time_by_week(_prefixes(spark, data_dir))


def revisit_after_abandon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of abandoned cohort visit-days whose client completes on a later day."""
    return abandonment.revisit_after_abandon(_cohort(spark, data_dir))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period funnel per arm within each k-means client segment."""
    hits = _cohort(spark, data_dir)
    flags = funnel.visit_step_flags(funnel.visit_step_counts(hits))
    return funnel.funnel_by_segment(flags, models.client_segments(hits))


def funnel_first_vs_return_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period funnel per arm on clients' first active day against later days."""
    return funnel.funnel_first_vs_return_days(_flags(spark, data_dir))


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = cohort.cohort_hits(load_inputs(spark, data_dir))
    return outcomes.experiment_scorecard(funnel.visit_step_flags(funnel.visit_step_counts(hits)), paths.path_prefixes(hits))


def completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.completion_curve(_flags(spark, data_dir))


def adjusted_completion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.adjusted_completion_lift(_flags(spark, data_dir))


def lift_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.lift_by_phase(load_inputs(spark, data_dir))


def readout_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    return robustness.readout_robustness(load_inputs(spark, data_dir))


def visit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.visit_paths(cohort.cohort_hits(load_inputs(spark, data_dir), with_rank=False))


def client_journeys(spark: SparkSession, data_dir: str, client_id: int | None = None) -> DataFrame:
    return journeys.client_journeys(load_inputs(spark, data_dir), client_id=client_id)


def repaired_hit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the repaired hits of both files as the table ``repaired_hit_log``."""
    return write_table(ingest.repaired_hits(load_inputs(spark, data_dir)), "repaired_hit_log")


def experiment_length_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.experiment_length_plan(_flags(spark, data_dir))


def next_experiment_split(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Writes the clients' arms in the next experiment as the table ``next_experiment_split``."""
    return write_table(planning.next_experiment_split(load_inputs(spark, data_dir), seed=seed), "next_experiment_split")
