"""Plan shape: the year range reaches the scan, the dimension is broadcast, no Python rows."""

from vigilake.operators import quality
from vigilake.plans import derived


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_pushes_filters_and_broadcasts(spark, data_dir):
    plan = _plan(derived.gold_monthly(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(ano,2007)" in plan and "LessThanOrEqual(ano,2025)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = derived.gold_kpi(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "faixa_etaria" not in plan


REPORTS = [
    "disease_total", "monitored_disease_count", "filter_options", "slice_cases", "ufs_for_region",
    "top10_municipalities", "top50_municipality_table", "breakdown_long_format", "age_profile_by_disease",
    "sex_distribution_by_disease", "race_distribution_by_disease", "case_fatality_by_disease_year",
    "urban_rural_share_by_uf", "breakdown_sum_check", "geo_enrich_silver", "cases_by_uf_year",
    "cases_by_region_year", "cases_by_uf_disease", "monthly_cases_by_uf", "municipality_share_of_national",
    "top_municipalities_per_uf", "top_municipalities_by_region", "dengue_series_combined",
    "annual_monthly_reconciliation", "municipalities_without_cases", "gold_totals_consistency",
    "cumulative_cases_by_year", "year_over_year_change", "first_last_year_with_cases", "rolling_12_month_cases",
    "monthly_series_gap_fill", "monthly_seasonality_by_disease", "endemic_channel_alerts",
    "source_quality_report", "source_schema_audit", "unmatched_municipality_codes", "duplicate_dimension_codes",
    "monthly_exact_duplicates", "batch_row_counts", "late_rows_by_batch",
    "approx_distinct_municipalities_by_disease_year", "approx_median_monthly_cases", "approx_top_municipalities",
    "reporting_delay_quantiles", "reporting_delay_by_channel", "stratified_row_sample",
]


def test_reports_plan_without_pair_joins_or_row_udfs(spark, data_dir):
    from vigilake import jobs
    for name in REPORTS:
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (name, bad)


def test_repeated_rows_are_counted_after_the_shuffle_only(spark):
    rows = [("dengue", "350000", "2020", "01", "residencia", c, 1) for c in (0.0, -0.0, float("nan"), float("nan"), None, None, 2.0)]
    df = spark.createDataFrame(rows, "doenca string, codigo_municipio string, ano string, mes string, tipo_municipio string, casos_mes double, id_lote long")
    found = quality.monthly_exact_duplicates(df)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert [r["copias"] for r in found.collect()] == [2, 2, 2]
