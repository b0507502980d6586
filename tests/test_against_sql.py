"""Every report and job compared with its DuckDB statement over the same extracts."""

import pytest

from vigilake import jobs
from vigilake import jobs_sql as sql

from helpers import assert_same, duck

CASES = {
    "bronze_municipality_load": (jobs.bronze_municipality_load, sql.BRONZE_MUNICIPALITY_LOAD_SQL),
    "bronze_annual_load": (jobs.bronze_annual_load, sql.BRONZE_ANNUAL_LOAD_SQL),
    "bronze_monthly_load": (jobs.bronze_monthly_load, sql.BRONZE_MONTHLY_LOAD_SQL),
    "bronze_full_load": (jobs.bronze_full_load, sql.BRONZE_FULL_LOAD_SQL),
    "bronze_status_report": (jobs.bronze_status_report, sql.BRONZE_STATUS_REPORT_SQL),
    "bronze_resume_load": (jobs.bronze_resume_load, sql.BRONZE_RESUME_LOAD_SQL),
    "merge_latest_batch_per_key": (jobs.merge_latest_batch_per_key, sql.MERGE_LATEST_BATCH_PER_KEY_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, sql.QUARANTINE_INVALID_ROWS_SQL),
    "silver_annual_tolerant": (jobs.silver_annual_tolerant, sql.SILVER_ANNUAL_SQL),
    "silver_annual_strict": (jobs.silver_annual_strict, sql.SILVER_ANNUAL_STRICT_SQL),
    "silver_monthly_build": (jobs.silver_monthly_build, sql.SILVER_MONTHLY_SQL),
    "replace_disease_partition": (jobs.replace_disease_partition, sql.SILVER_ANNUAL_SQL),
    "geo_enrich_silver": (jobs.geo_enrich_silver, sql.GEO_ENRICH_SILVER_SQL),
    "gold_kpi_total_by_disease": (jobs.gold_kpi_total_by_disease, sql.GOLD_KPI_SQL),
    "gold_cases_by_municipality_year": (jobs.gold_cases_by_municipality_year, sql.GOLD_MUNICIPALITY_YEAR_SQL),
    "gold_monthly_cases": (jobs.gold_monthly_cases, sql.GOLD_MONTHLY_SQL),
    "gold_cases_by_municipality": (jobs.gold_cases_by_municipality, sql.GOLD_MUNICIPALITY_SQL),
    "refresh_all_layers": (jobs.refresh_all_layers, sql.REFRESH_ALL_LAYERS_SQL),
    "disease_total": (jobs.disease_total, sql.DISEASE_TOTAL_SQL),
    "monitored_disease_count": (jobs.monitored_disease_count, sql.MONITORED_DISEASE_COUNT_SQL),
    "filter_options": (jobs.filter_options, sql.FILTER_OPTIONS_SQL),
    "slice_cases": (jobs.slice_cases, sql.SLICE_CASES_SQL),
    "ufs_for_region": (jobs.ufs_for_region, sql.UFS_FOR_REGION_SQL),
    "top10_municipalities": (jobs.top10_municipalities, sql.TOP10_MUNICIPALITIES_SQL),
    "top50_municipality_table": (jobs.top50_municipality_table, sql.TOP50_MUNICIPALITY_TABLE_SQL),
    "breakdown_long_format": (jobs.breakdown_long_format, sql.BREAKDOWN_LONG_FORMAT_SQL),
    "age_profile_by_disease": (jobs.age_profile_by_disease, sql.AGE_PROFILE_BY_DISEASE_SQL),
    "sex_distribution_by_disease": (jobs.sex_distribution_by_disease, sql.SEX_DISTRIBUTION_BY_DISEASE_SQL),
    "race_distribution_by_disease": (jobs.race_distribution_by_disease, sql.RACE_DISTRIBUTION_BY_DISEASE_SQL),
    "case_fatality_by_disease_year": (jobs.case_fatality_by_disease_year, sql.CASE_FATALITY_BY_DISEASE_YEAR_SQL),
    "urban_rural_share_by_uf": (jobs.urban_rural_share_by_uf, sql.URBAN_RURAL_SHARE_BY_UF_SQL),
    "breakdown_sum_check": (jobs.breakdown_sum_check, sql.BREAKDOWN_SUM_CHECK_SQL),
    "cases_by_uf_year": (jobs.cases_by_uf_year, sql.CASES_BY_UF_YEAR_SQL),
    "cases_by_region_year": (jobs.cases_by_region_year, sql.CASES_BY_REGION_YEAR_SQL),
    "cases_by_uf_disease": (jobs.cases_by_uf_disease, sql.CASES_BY_UF_DISEASE_SQL),
    "monthly_cases_by_uf": (jobs.monthly_cases_by_uf, sql.MONTHLY_CASES_BY_UF_SQL),
    "municipality_share_of_national": (jobs.municipality_share_of_national, sql.MUNICIPALITY_SHARE_OF_NATIONAL_SQL),
    "top_municipalities_per_uf": (jobs.top_municipalities_per_uf, sql.TOP_MUNICIPALITIES_PER_UF_SQL),
    "dengue_series_combined": (jobs.dengue_series_combined, sql.DENGUE_SERIES_COMBINED_SQL),
    "annual_monthly_reconciliation": (jobs.annual_monthly_reconciliation, sql.ANNUAL_MONTHLY_RECONCILIATION_SQL),
    "municipalities_without_cases": (jobs.municipalities_without_cases, sql.MUNICIPALITIES_WITHOUT_CASES_SQL),
    "gold_totals_consistency": (jobs.gold_totals_consistency, sql.GOLD_TOTALS_CONSISTENCY_SQL),
    "cumulative_cases_by_year": (jobs.cumulative_cases_by_year, sql.CUMULATIVE_CASES_BY_YEAR_SQL),
    "year_over_year_change": (jobs.year_over_year_change, sql.YEAR_OVER_YEAR_CHANGE_SQL),
    "first_last_year_with_cases": (jobs.first_last_year_with_cases, sql.FIRST_LAST_YEAR_WITH_CASES_SQL),
    "rolling_12_month_cases": (jobs.rolling_12_month_cases, sql.ROLLING_12_MONTH_CASES_SQL),
    "monthly_series_gap_fill": (jobs.monthly_series_gap_fill, sql.MONTHLY_SERIES_GAP_FILL_SQL),
    "monthly_seasonality_by_disease": (jobs.monthly_seasonality_by_disease, sql.MONTHLY_SEASONALITY_BY_DISEASE_SQL),
    "endemic_channel_alerts": (jobs.endemic_channel_alerts, sql.ENDEMIC_CHANNEL_ALERTS_SQL),
    "source_quality_report": (jobs.source_quality_report, sql.SOURCE_QUALITY_REPORT_SQL),
    "source_schema_audit": (jobs.source_schema_audit, sql.SOURCE_SCHEMA_AUDIT_SQL),
    "unmatched_municipality_codes": (jobs.unmatched_municipality_codes, sql.UNMATCHED_MUNICIPALITY_CODES_SQL),
    "duplicate_dimension_codes": (jobs.duplicate_dimension_codes, sql.DUPLICATE_DIMENSION_CODES_SQL),
    "monthly_exact_duplicates": (jobs.monthly_exact_duplicates, sql.MONTHLY_EXACT_DUPLICATES_SQL),
    "batch_row_counts": (jobs.batch_row_counts, sql.BATCH_ROW_COUNTS_SQL),
    "late_rows_by_batch": (jobs.late_rows_by_batch, sql.LATE_ROWS_BY_BATCH_SQL),
    "reporting_delay_quantiles": (jobs.reporting_delay_quantiles, sql.REPORTING_DELAY_QUANTILES_SQL),
    "reporting_delay_by_channel": (jobs.reporting_delay_by_channel, sql.REPORTING_DELAY_BY_CHANNEL_SQL),
    "top_municipalities_by_region": (jobs.top_municipalities_by_region, sql.TOP_MUNICIPALITIES_BY_REGION_SQL),
    "bronze_source_tables_load": (jobs.bronze_source_tables_load, sql.BRONZE_SOURCE_TABLES_LOAD_SQL),
    "silver_monthly_strict": (jobs.silver_monthly_strict, sql.SILVER_MONTHLY_STRICT_SQL),
    "incidence_by_uf_year": (jobs.incidence_by_uf_year, sql.INCIDENCE_BY_UF_YEAR_SQL),
    "outbreak_episodes": (jobs.outbreak_episodes, sql.OUTBREAK_EPISODES_SQL),
    "verified_batch_load": (jobs.verified_batch_load, sql.VERIFIED_BATCH_LOAD_SQL),
    "published_totals_revisions": (jobs.published_totals_revisions, sql.PUBLISHED_TOTALS_REVISIONS_SQL),
    "nowcast_recent_months": (jobs.nowcast_recent_months, sql.NOWCAST_RECENT_MONTHS_SQL),
    "kpi_inflation_audit": (jobs.kpi_inflation_audit, sql.KPI_INFLATION_AUDIT_SQL),
    "silver_refresh": (jobs.silver_refresh, sql.SILVER_REFRESH_SQL),
    "gold_refresh": (jobs.gold_refresh, sql.GOLD_REFRESH_SQL),
    "refresh_silver_gold": (jobs.refresh_silver_gold, sql.REFRESH_SILVER_GOLD_SQL),
    "lake_table_row_counts": (jobs.lake_table_row_counts, sql.LAKE_TABLE_ROW_COUNTS_SQL),
    "rankings_for_every_filter": (jobs.rankings_for_every_filter, sql.RANKINGS_FOR_EVERY_FILTER_SQL),
    "municipality_code_suggestions": (jobs.municipality_code_suggestions, sql.MUNICIPALITY_CODE_SUGGESTIONS_SQL),
    "municipality_year_history": (jobs.municipality_year_history, sql.MUNICIPALITY_YEAR_HISTORY_SQL),
    "repaired_monthly_load": (jobs.repaired_monthly_load, sql.REPAIRED_MONTHLY_LOAD_SQL),
    "streaming_rows_with_batch_records": (jobs.streaming_rows_with_batch_records, sql.ROWS_WITH_BATCH_RECORDS_SQL),
    "refresh_changed_tables": (jobs.refresh_changed_tables, sql.REFRESH_CHANGED_TABLES_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, sample, name):
    fn, statement = CASES[name]
    source = f"{data_dir}/{sample}"
    assert_same(fn(spark, source), duck(source), statement)
