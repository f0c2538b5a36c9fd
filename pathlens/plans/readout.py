"""The end-to-end experiment readout: audits, cohort, funnels, profiles and paths.

Inputs are read under their declared schemas and audited first. What several
results share is written once as a table: the enriched hits, the ranked cohort,
its visit-day flags and its paths. Results start from these stored rows rather
than shuffling the hits again, and a lost executor costs no more than the
stage it was running. Each result is written as a table of its own name;
reruns replace the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathlens.operators import abandonment, cohort, funnel, paths, quality, summary
from pathlens.plans.publish import write_table
from pathlens.sources.readers import load_inputs
from pathlens.spec import DEFAULT_SPEC, FunnelSpec

READOUT_RESULTS = (
    "source_audit",
    "stage_audit",
    "date_coverage",
    "clients_missing_profile",
    "shared_visitors",
    "cohort_summary",
    "period_funnel",
    "daily_funnel",
    "starter_summary",
    "completer_summary",
    "strict_paths",
    "completion_time",
    "failed_starts",
    "abandoned_page_views",
)


def run_readout(spark: SparkSession, data_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write every readout result as a table; return (result_name, rows)."""
    inputs = load_inputs(spark, data_dir)
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_table(df, name)
        return written[name]

    enriched = write_table(cohort.enriched_hits(inputs, spec, with_rank=False), "readout_hits")
    save("source_audit", quality.source_audit(inputs))
    save("stage_audit", quality.stage_audit(enriched, spec))
    save("date_coverage", quality.date_coverage(cohort.period_hits(inputs.hit_parts, spec)))
    save("clients_missing_profile", quality.clients_missing_profile(enriched, spec))
    save("shared_visitors", cohort.shared_visitors(cohort.period_hits(inputs.hit_parts, spec)))

    ranked = write_table(cohort.cohort_from_enriched(cohort.with_visit_rank(enriched), spec), "cohort_hits")
    flags = write_table(funnel.visit_step_flags(funnel.visit_step_counts(ranked, spec)), "readout_flags")
    save("cohort_summary", summary.cohort_summary(ranked))
    save("period_funnel", funnel.period_funnel(flags))
    save("daily_funnel", funnel.daily_funnel(flags))
    save("starter_summary", summary.starter_summary(flags))
    save("completer_summary", summary.completer_summary(flags))
    prefixes = write_table(paths.path_prefixes(ranked, spec), "readout_paths")
    save("strict_paths", paths.strict_paths(prefixes))
    save("completion_time", paths.completion_time(prefixes))
    save("failed_starts", paths.failed_starts(prefixes))
    save("abandoned_page_views", abandonment.abandoned_page_views(ranked, spec))

    counts = [(name, written[name].count()) for name in READOUT_RESULTS]
    return spark.createDataFrame(counts, "result_name string, rows bigint")
