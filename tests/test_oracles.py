"""Each report and load equals its DuckDB statement over the same tables."""

import pytest

from adfunnel.plans import loads, repair, reports, statements

from .compare import assert_same_rows, data_dir

CASES = [
    ("hourly_fact", loads.run_hourly_fact, loads.FULL_LOAD_SQL),
    ("full_load", loads.run_full_load, loads.FULL_LOAD_SQL),
    ("full_load_by_grain", loads.run_full_load_by_grain, loads.FULL_LOAD_BY_GRAIN_SQL),
    ("incremental_load", loads.run_incremental_load, loads.INCREMENTAL_LOAD_FROM_EMPTY_SQL),
    ("daily_job_funnel", reports.run_daily_job_funnel, reports.DAILY_JOB_FUNNEL_SQL),
    ("company_daily_funnel", reports.run_company_daily_funnel, reports.COMPANY_DAILY_FUNNEL_SQL),
    ("campaign_funnel_rates", reports.run_campaign_funnel_rates, reports.CAMPAIGN_FUNNEL_RATES_SQL),
    ("publisher_daily_performance", reports.run_publisher_daily_performance, reports.PUBLISHER_DAILY_PERFORMANCE_SQL),
    ("top_jobs_daily_clicks", reports.run_top_jobs_daily_clicks, reports.TOP_JOBS_DAILY_CLICKS_SQL),
    ("company_top_jobs", reports.run_company_top_jobs, reports.COMPANY_TOP_JOBS_SQL),
    ("hour_of_day_profile", reports.run_hour_of_day_profile, reports.HOUR_OF_DAY_PROFILE_SQL),
    ("campaign_spend_running_total", reports.run_campaign_spend_running_total, reports.CAMPAIGN_SPEND_RUNNING_TOTAL_SQL),
    ("job_hourly_spend_change", reports.run_job_hourly_spend_change, reports.JOB_HOURLY_SPEND_CHANGE_SQL),
    ("job_trailing_conversion_rate", reports.run_job_trailing_conversion_rate, reports.JOB_TRAILING_CONVERSION_RATE_SQL),
    ("daily_active_jobs", reports.run_daily_active_jobs, reports.DAILY_ACTIVE_JOBS_SQL),
    ("new_jobs_first_click", reports.run_new_jobs_first_click, reports.NEW_JOBS_FIRST_CLICK_SQL),
    ("daily_stage_totals", reports.run_daily_stage_totals, reports.DAILY_STAGE_TOTALS_SQL),
    ("attribution_mismatch", reports.run_attribution_mismatch, reports.ATTRIBUTION_MISMATCH_SQL),
    ("campaign_spend_anomalies", reports.run_campaign_spend_anomalies, reports.CAMPAIGN_SPEND_ANOMALIES_SQL),
    ("funnel_rollup", reports.run_funnel_rollup, reports.FUNNEL_ROLLUP_SQL),
    ("publisher_campaign_reach", reports.run_publisher_campaign_reach, reports.PUBLISHER_CAMPAIGN_REACH_SQL),
    ("hourly_stage_metrics", reports.run_hourly_stage_metrics, reports.HOURLY_STAGE_METRICS_SQL),
    ("clean_events", reports.run_clean_events, reports.CLEAN_EVENTS_SQL),
    ("source_watermark", reports.run_source_watermark, reports.SOURCE_WATERMARK_SQL),
    ("fact_dedup_by_measures", repair.run_fact_dedup_by_measures, repair.FACT_DEDUP_BY_MEASURES_SQL),
    ("migrate_fact_to_grain", repair.run_migrate_fact_to_grain, repair.MIGRATE_FACT_TO_GRAIN_SQL),
    ("complete_job_dimension", repair.run_complete_job_dimension, repair.COMPLETE_JOB_DIMENSION_SQL),
    ("weekly_company_statement", statements.run_weekly_company_statement, statements.WEEKLY_COMPANY_STATEMENT_SQL),
    ("has_new_data", reports.run_has_new_data, reports.HAS_NEW_DATA_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, scale, name, run, sql):
    folder = data_dir(scale)
    assert_same_rows(run(spark, folder), sql, folder)
