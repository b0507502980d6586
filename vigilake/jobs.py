"""Runnable jobs and reports of the lake, each a function of ``(spark, source_dir)``.

``source_dir`` holds the extract tables (``municipio``, ``lote_carga``, ``notif_mensal``,
``notif_anual_completo``, ``notif_anual_basico``) as Parquet. Reports derive the layers they
need lazily and return a DataFrame; jobs write a lake under the session's shared scratch
folder (``spark.checkpoint.dir``) and return what they read back from it.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.cleaning import bronze_rule
from vigilake.operators import approx, breakdowns, explore, forecast, gold, quality, regional, series, shifts, silver, timeliness
from vigilake.plans import bronze as bronze_jobs
from vigilake.plans import changes, derived, layers, single_sources, verified_batches
from vigilake.plans.incremental import BatchAppender, load_mended, merge_batches, quarantine, read_mended, read_merged
from vigilake.sources import extracts
from vigilake.sources.lake import Lake, scratch_root
from vigilake.sources.versions import Versions
from vigilake.streaming import jobs as streaming

log = logging.getLogger(__name__)


def _report(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- bronze jobs
def bronze_municipality_load(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    bronze_jobs.load_municipalities(lake, extracts.dimension(spark, source_dir))
    return lake.read(lake.bronze_path(spec.BRONZE_DIMENSION_TABLE)).select(spec.CODE, spec.NAME)


def bronze_annual_load(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    bronze_jobs.load_annual(lake, extracts.annual_sources(spark, source_dir))
    return bronze_jobs.read_bronze_facts(lake, "anual", derived.ANNUAL_COLUMNS)


def bronze_monthly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    bronze_jobs.load_monthly(lake, extracts.monthly(spark, source_dir))
    return bronze_jobs.read_bronze_facts(lake, "mensal", derived.MONTHLY_COLUMNS)


def bronze_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    counts = bronze_jobs.full_load(lake, spark, source_dir)
    return _report(spark, list(counts.items()), "tabela string, linhas bigint")


def bronze_resume_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume on a fresh lake: every fact table is missing, so every one is loaded."""
    lake = Lake.fresh(spark)
    rows = bronze_jobs.resume_load(lake, spark, source_dir)
    return _report(spark, rows, "tabela string, acao string, linhas bigint")


def bronze_source_tables_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every source table that holds one disease and grain into its own bronze table."""
    lake = Lake.fresh(spark)
    tables = [(d, g) for g in spec.GRAINS for d in spec.SINGLE_SOURCE_DISEASES]
    for disease, grain in tables:
        single_sources.load_source_table(lake, extracts.single_source(spark, source_dir, disease, grain), disease, grain)
    return reduce(DataFrame.unionByName, [single_sources.read_source_table(lake, *t) for t in tables])


def bronze_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    bronze_jobs.full_load(lake, spark, source_dir)
    return _report(spark, bronze_jobs.status_report(lake), "tabela string, status string, linhas bigint")


def bronze_incremental_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the batch appender twice; the second run finds nothing pending."""
    lake = Lake.fresh(spark)
    appender = BatchAppender(lake)
    batches, monthly = extracts.batches(spark, source_dir), extracts.monthly(spark, source_dir)
    appender.run(batches, monthly)
    appender.run(batches, monthly)
    return appender.read()


def merge_latest_batch_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all monthly batches into a fresh merged bronze table (latest batch per key)."""
    lake = Lake.fresh(spark)
    target = f"{lake.root}/bronze/mensal_mesclado"
    rows = bronze_rule(extracts.monthly(spark, source_dir), "mensal")
    merge_batches(lake, target, rows)
    return read_merged(lake, target).select(*latest_batch_columns())


def latest_batch_columns():
    return (spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.MONTH, spec.KIND, "casos_mes", spec.BATCH)


def verified_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load only batches with as many rows as declared, and report on every batch."""
    return verified_batches.load_whole_batches(
        Lake.fresh(spark), extracts.batches(spark, source_dir), extracts.read_table(spark, source_dir, spec.DECLARED_SOURCE),
        extracts.monthly(spark, source_dir), extracts.annual_sources(spark, source_dir))


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    qpath, vpath = f"{lake.root}/quarantine/notif_mensal", f"{lake.root}/validated/notif_mensal"
    quarantine(lake, extracts.monthly(spark, source_dir), qpath, vpath)
    cols = list(extracts.monthly(spark, source_dir).columns) + ["motivo"]
    return lake.read(qpath).select(*cols)


def repaired_monthly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load monthly rows whose keys are right or wrong only in form; the rest goes to quarantine."""
    lake = Lake.fresh(spark)
    target = f"{lake.root}/bronze/mensal_corrigido"
    load_mended(lake, extracts.monthly(spark, source_dir), target, f"{lake.root}/quarantine/chaves")
    return read_mended(lake, target)


# ---------------------------------------------------------------- silver and gold jobs
def _raise_failed(results: dict[str, object]) -> None:
    """Raise if a silver write failed for any disease, naming each with its error."""
    failed = {d: e for d, e in results.items() if isinstance(e, Exception)}
    if failed:
        what = "; ".join(f"{d}: {str(e).splitlines()[0]}" for d, e in failed.items())
        raise RuntimeError(f"silver build failed for {what}") from next(iter(failed.values()))


def _lake_with_silver(spark: SparkSession, source_dir: str, strict: bool = False, grains=spec.GRAINS):
    """A fresh lake whose silver was built from the extracts (bronze kept lazy).

    A strict build leaves out the diseases whose source lacks breakdown measures and reports
    them as ``erro``. Any other failure is raised once the other diseases are written.
    """
    lake = Lake.fresh(spark)
    dim = derived.bronze_dimension(spark, source_dir)
    report = []
    if "anual" in grains:
        groups = []
        for name, df in derived.bronze_annual_frames(spark, source_dir).items():
            carried = [d for d in spec.DISEASES if spec.ANNUAL_SOURCE_OF[d] == name]
            try:
                silver.conform_annual(df, strict=strict)
            except silver.MissingMeasures as exc:
                log.warning("annual silver failed for %s: %s", ", ".join(carried), exc)
                report += [(spec.bronze_table_name(d, "anual"), "erro", None) for d in carried]
                continue
            groups.append((carried, df))
        results = layers.write_silver(lake, "anual", groups, dim)
        _raise_failed(results)
        report += [(spec.bronze_table_name(d, "anual"), "ok", n) for d, n in results.items()]
    if "mensal" in grains:
        rows = derived.bronze_monthly(spark, source_dir)
        counts = lake.replace_partitions(silver.silver_monthly(rows, dim), "mensal", list(spec.DISEASES))
        report += [(spec.bronze_table_name(d, "mensal"), "ok", n) for d, n in counts.items()]
    return lake, report


def silver_annual_tolerant(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with_silver(spark, source_dir, grains=("anual",))
    return lake.read_silver("anual")


def silver_annual_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with_silver(spark, source_dir, strict=True, grains=("anual",))
    return lake.read_silver("anual")


def silver_monthly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with_silver(spark, source_dir, grains=("mensal",))
    return lake.read_silver("mensal")


def silver_monthly_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly silver of the diseases whose own source table has every key column."""
    lake = Lake.fresh(spark)
    sources = {d: extracts.single_source(spark, source_dir, d, "mensal") for d in spec.SINGLE_SOURCE_DISEASES}
    single_sources.silver_monthly_strict(lake, sources, derived.bronze_dimension(spark, source_dir))
    return lake.read_silver("mensal")


def replace_disease_partition(spark: SparkSession, source_dir: str, doenca: str = "dengue") -> DataFrame:
    """Build annual silver for all diseases, then rebuild and publish one disease's rows.

    Readers follow the published version: they see the disease's old rows up to that moment and
    the new ones after it. If the rebuild fails, the version before it stays.
    """
    versions, dimension = _fresh_versions(spark), derived.bronze_dimension(spark, source_dir)
    frames = derived.bronze_annual_frames(spark, source_dir)
    layers.publish_silver(versions, "anual", [([d for d in spec.DISEASES if spec.ANNUAL_SOURCE_OF[d] == name], df) for name, df in frames.items()], dimension)
    if doenca in spec.DISEASES:
        rows = frames[spec.ANNUAL_SOURCE_OF[doenca]].where(F.col(spec.DISEASE_COL) == doenca)
        layers.publish_silver(versions, "anual", [([doenca], rows)], dimension)
    return versions.lake().read_silver("anual")


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    bronze_jobs.full_load(lake, spark, source_dir)
    return _report(spark, layers.refresh_silver(lake), "tabela string, status string, linhas bigint")


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    bronze_jobs.full_load(lake, spark, source_dir)
    layers.refresh_silver(lake)
    return _report(spark, layers.refresh_gold(lake), "tabela string, status string, linhas bigint")


REFRESH_SCHEMA = "camada string, tabela string, status string, linhas bigint"


def refresh_all_layers(spark: SparkSession, source_dir: str, etapa: str = "all") -> DataFrame:
    lake = Lake.fresh(spark)
    return _report(spark, layers.refresh_layers(lake, spark, source_dir, etapa), REFRESH_SCHEMA)


def refresh_silver_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    bronze_jobs.full_load(lake, spark, source_dir)
    rows = layers.refresh_layers(lake, spark, source_dir, "silver")
    rows += layers.refresh_layers(lake, spark, source_dir, "gold")
    return _report(spark, rows, REFRESH_SCHEMA)


def lake_table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    layers.refresh_layers(lake, spark, source_dir, "all")
    tables = layers.all_table_paths(lake)
    counts = lake.count_tables({(c, t): p for c, t, p in tables if lake.is_committed(p)})
    return _report(spark, [(c, t, counts.get((c, t), 0)) for c, t, _ in tables], "camada string, tabela string, linhas bigint")


CUTOFF = "2025-01-01 00:00:00"


def _sources(spark: SparkSession, source_dir: str) -> changes.Sources:
    return changes.Sources(extracts.dimension(spark, source_dir), extracts.annual_sources(spark, source_dir), extracts.monthly(spark, source_dir))


def _fresh_versions(spark: SparkSession) -> Versions:
    return Versions(spark, f"{scratch_root(spark)}/versions-{uuid.uuid4().hex}")


def refresh_changed_tables(spark: SparkSession, source_dir: str, corte: str = CUTOFF) -> DataFrame:
    """Refresh a lake that knows the batches loaded before ``corte`` (UTC) with all others, and
    report which of its tables that rebuilt."""
    versions, sources = _fresh_versions(spark), _sources(spark, source_dir)
    changes.refresh_changed(versions, sources.before(extracts.batches(spark, source_dir), corte))
    version, rebuilt = changes.refresh_changed(versions, sources)
    return _report(spark, [(*t.split("/"), "refeita" if t in rebuilt else "mantida", version.rows[t]) for t in version.tables],
                   "camada string, tabela string, acao string, linhas bigint")


def restore_lake_version(spark: SparkSession, source_dir: str, corte: str = CUTOFF) -> DataFrame:
    """Refresh a lake that knows the batches loaded before ``corte`` (UTC), undo that refresh, and
    report the rows of every table before it, after it and now."""
    versions, sources = _fresh_versions(spark), _sources(spark, source_dir)
    before, _ = changes.refresh_changed(versions, sources.before(extracts.batches(spark, source_dir), corte))
    after, _ = changes.refresh_changed(versions, sources)
    now = changes.case_totals(versions, versions.restore(before))
    return _report(spark, [(*t.split("/"), before.rows[t], after.rows[t], *now[t]) for t in now],
                   "camada string, tabela string, linhas_1 bigint, linhas_2 bigint, linhas bigint, casos bigint")


def _write_gold(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    lake = Lake.fresh(spark)
    lake.replace(df, lake.gold_path(table))
    return lake.read(lake.gold_path(table))


def gold_kpi_total_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_gold(spark, derived.gold_kpi(spark, source_dir), "kpi_total_por_doenca")


def gold_cases_by_municipality_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_gold(spark, derived.gold_municipality_year(spark, source_dir), "casos_por_municipio_ano")


def gold_monthly_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_gold(spark, derived.gold_monthly(spark, source_dir), "casos_mensais")


def gold_cases_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_gold(spark, derived.gold_municipality(spark, source_dir), "casos_por_municipio")


# ---------------------------------------------------------------- dashboard
def disease_total(spark: SparkSession, source_dir: str, doenca: str = "dengue") -> DataFrame:
    return gold.disease_total(derived.silver_annual(spark, source_dir), doenca)


def monitored_disease_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.monitored_disease_count(derived.gold_kpi(spark, source_dir))


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.filter_options(derived.gold_municipality_year(spark, source_dir))


def ufs_for_region(spark: SparkSession, source_dir: str, regiao: str | None = None) -> DataFrame:
    return explore.ufs_for_region(derived.gold_municipality_year(spark, source_dir), regiao)


def slice_cases(spark: SparkSession, source_dir: str, doenca: str | None = "dengue", ano: str | None = None,
                regiao: str | None = None, uf: str | None = None) -> DataFrame:
    return explore.slice_cases(derived.gold_municipality_year(spark, source_dir), doenca, ano, regiao, uf)


def _top(spark, source_dir, k, with_geo, doenca, ano, regiao, uf):
    """Rank from municipality-year gold when a year is given, else from all-years gold."""
    if ano is not None:
        src_year, src_all = derived.gold_municipality_year(spark, source_dir), None
    else:
        src_year, src_all = None, derived.gold_municipality(spark, source_dir)
    return explore.top_municipalities(src_year, src_all, k, doenca, ano, regiao, uf, with_geo=with_geo)


def top10_municipalities(spark: SparkSession, source_dir: str, doenca: str | None = "dengue", ano: str | None = None,
                         regiao: str | None = None, uf: str | None = None) -> DataFrame:
    return _top(spark, source_dir, 10, False, doenca, ano, regiao, uf)


def top50_municipality_table(spark: SparkSession, source_dir: str, doenca: str | None = "dengue",
                             ano: str | None = None, regiao: str | None = None, uf: str | None = None) -> DataFrame:
    return _top(spark, source_dir, 50, True, doenca, ano, regiao, uf)


def rankings_for_every_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.rankings_for_every_filter(derived.gold_municipality_year(spark, source_dir))


# ---------------------------------------------------------------- breakdown reports
def breakdown_long_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return breakdowns.breakdown_long_format(derived.silver_annual(spark, source_dir))


def age_profile_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return breakdowns.age_profile_by_disease(derived.silver_annual(spark, source_dir))


def sex_distribution_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return breakdowns.sex_distribution_by_disease(derived.silver_annual(spark, source_dir))


def race_distribution_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return breakdowns.race_distribution_by_disease(derived.silver_annual(spark, source_dir))


def case_fatality_by_disease_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return breakdowns.case_fatality_by_disease_year(derived.silver_annual(spark, source_dir))


def urban_rural_share_by_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    return breakdowns.urban_rural_share_by_uf(derived.silver_annual(spark, source_dir))


def breakdown_sum_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return breakdowns.breakdown_sum_check(derived.silver_annual(spark, source_dir))


def geo_enrich_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    from vigilake.functions.geo import with_geography
    s = derived.silver_annual(spark, source_dir).select(spec.CODE, spec.NAME, spec.YEAR, spec.KIND, "casos_ano",
                                                        spec.DISEASE_COL)
    return with_geography(s)


# ---------------------------------------------------------------- regional reports
def cases_by_uf_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.cases_by_uf_year(derived.gold_municipality_year(spark, source_dir))


def incidence_by_uf_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.incidence_by_uf_year(cases_by_uf_year(spark, source_dir),
                                         extracts.read_table(spark, source_dir, spec.POPULATION_SOURCE))


def smoothed_municipal_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.smoothed_municipal_incidence(derived.gold_municipality_year(spark, source_dir),
                                                 extracts.read_table(spark, source_dir, spec.POPULATION_SOURCE))


def cases_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.cases_by_region_year(derived.gold_municipality_year(spark, source_dir))


def cases_by_uf_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.cases_by_uf_disease(derived.gold_municipality(spark, source_dir))


def monthly_cases_by_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.monthly_cases_by_uf(derived.gold_monthly(spark, source_dir))


def municipality_share_of_national(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.municipality_share_of_national(derived.gold_municipality(spark, source_dir))


def top_municipalities_per_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.top_municipalities_per_uf(derived.gold_municipality(spark, source_dir))


def top_municipalities_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.top_municipalities_by_region(derived.gold_municipality(spark, source_dir))


def dengue_series_combined(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.dengue_series_combined(derived.gold_municipality_year(spark, source_dir))


def annual_monthly_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.annual_monthly_reconciliation(derived.gold_municipality_year(spark, source_dir),
                                                  derived.gold_monthly(spark, source_dir))


def municipalities_without_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.municipalities_without_cases(derived.bronze_dimension(spark, source_dir),
                                                 derived.gold_municipality(spark, source_dir))


def gold_totals_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.gold_totals_consistency(derived.gold_kpi(spark, source_dir),
                                            derived.gold_municipality_year(spark, source_dir),
                                            derived.gold_municipality(spark, source_dir))


# ---------------------------------------------------------------- time series
def cumulative_cases_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.cumulative_cases_by_year(derived.gold_municipality_year(spark, source_dir))


def year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.year_over_year_change(derived.gold_municipality_year(spark, source_dir))


def first_last_year_with_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.first_last_year_with_cases(derived.gold_municipality_year(spark, source_dir))


def rolling_12_month_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.rolling_12_month_cases(derived.gold_monthly(spark, source_dir))


def monthly_series_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_series_gap_fill(derived.gold_monthly(spark, source_dir))


def monthly_seasonality_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_seasonality_by_disease(derived.gold_monthly(spark, source_dir))


def endemic_channel_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.endemic_channel_alerts(derived.gold_monthly(spark, source_dir))


def outbreak_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.outbreak_episodes(endemic_channel_alerts(spark, source_dir))


def case_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shifts.case_level_shifts(derived.gold_municipality_year(spark, source_dir))


def monthly_case_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.monthly_case_forecast(derived.gold_monthly(spark, source_dir))


# ---------------------------------------------------------------- audits
def _raw_sources(spark, source_dir):
    return {spec.MONTHLY_SOURCE: extracts.monthly(spark, source_dir), **extracts.annual_sources(spark, source_dir)}


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_quality_report(_raw_sources(spark, source_dir))


def source_schema_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_schema_audit(extracts.annual_sources(spark, source_dir))


def unmatched_municipality_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    annual = derived.bronze_annual_frames(spark, source_dir)
    cols = [spec.DISEASE_COL, spec.CODE, "casos_ano"]
    by_grain = {"anual": reduce(DataFrame.unionByName, [df.select(*cols) for df in annual.values()]),
                "mensal": derived.bronze_monthly(spark, source_dir)}
    return quality.unmatched_municipality_codes(by_grain, derived.bronze_dimension(spark, source_dir))


def municipality_code_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.municipality_code_suggestions(unmatched_municipality_codes(spark, source_dir), derived.bronze_dimension(spark, source_dir))


def duplicate_dimension_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_dimension_codes(derived.bronze_dimension(spark, source_dir))


def monthly_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.monthly_exact_duplicates(extracts.monthly(spark, source_dir))


def batch_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.batch_row_counts(extracts.batches(spark, source_dir), extracts.monthly(spark, source_dir),
                                    list(extracts.annual_sources(spark, source_dir).values()))


def late_rows_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_rows_by_batch(extracts.batches(spark, source_dir), extracts.monthly(spark, source_dir))


def kpi_inflation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.kpi_inflation_audit(derived.gold_kpi(spark, source_dir), list(extracts.annual_sources(spark, source_dir).values()))


# ---------------------------------------------------------------- late batches
def nowcast_recent_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeliness.nowcast_recent_months(derived.bronze_monthly(spark, source_dir), extracts.batches(spark, source_dir))


def published_totals_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeliness.published_totals_revisions(list(derived.bronze_annual_frames(spark, source_dir).values()),
                                                 extracts.batches(spark, source_dir))


def municipality_year_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeliness.municipality_year_history(list(derived.bronze_annual_frames(spark, source_dir).values()), extracts.batches(spark, source_dir))


# ---------------------------------------------------------------- approximate
def approx_distinct_municipalities_by_disease_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_municipalities(derived.bronze_monthly(spark, source_dir))


def approx_median_monthly_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_median_monthly_cases(derived.bronze_monthly(spark, source_dir))


def approx_top_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_municipalities(derived.bronze_monthly(spark, source_dir))


def reporting_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.reporting_delay_quantiles(extracts.batches(spark, source_dir), extracts.monthly(spark, source_dir))


def reporting_delay_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.reporting_delay_by_channel(extracts.batches(spark, source_dir), extracts.monthly(spark, source_dir))


def stratified_row_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.stratified_row_sample(extracts.monthly(spark, source_dir))


# ---------------------------------------------------------------- streaming
def streaming_bronze_monthly_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    job = streaming.MonthlyBronzeStream(lake)
    job.run(streaming._stream(spark, source_dir, spec.MONTHLY_SOURCE))
    job.run(streaming._stream(spark, source_dir, spec.MONTHLY_SOURCE))
    return job.read()


def streaming_rows_with_batch_records(spark: SparkSession, source_dir: str) -> DataFrame:
    job = streaming.RowsWithRecords(Lake.fresh(spark))
    job.run(streaming._stream(spark, source_dir, spec.MONTHLY_SOURCE), streaming._stream(spark, source_dir, spec.BATCH_SOURCE))
    return job.read()


def streaming_monthly_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    job = streaming.GoldStream(lake, "casos_mensais", keys=streaming.MONTHLY_GOLD_KEYS,
                               schema=streaming.MONTHLY_GOLD_SCHEMA)
    job.run(streaming.monthly_gold_stream(spark, source_dir, streaming._stream(spark, source_dir, spec.MONTHLY_SOURCE)))
    return job.read()


def streaming_kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    job = streaming.GoldStream(lake, "kpi_total_por_doenca", finish=streaming.complete_kpi(spark))
    streams = [streaming._stream(spark, source_dir, t) for t in spec.ANNUAL_SOURCES]
    job.run(streaming.kpi_stream(spark, source_dir, streams))
    return job.read()


def streaming_load_windows_with_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    windows = streaming.load_windows(spark, source_dir, streaming._stream(spark, source_dir, spec.MONTHLY_SOURCE))
    return streaming.run_append(lake, windows, "janelas_carga")
