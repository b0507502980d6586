"""The lake's layers derived lazily from the extract tables, with nothing written.

Reports read these frames; Catalyst fuses the whole chain (scan → bronze rule → name join →
aggregation) into one plan, prunes the columns each report needs and pushes the year range
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake import spec
from vigilake.functions.cleaning import bronze_rule, clean_dimension
from vigilake.operators import gold, silver
from vigilake.sources import extracts


def bronze_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_dimension(extracts.dimension(spark, source_dir))


def bronze_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rule(extracts.monthly(spark, source_dir), "mensal")


def bronze_annual_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Bronze annual rows per source table (each keeps its own columns)."""
    return {name: bronze_rule(df, "anual") for name, df in extracts.annual_sources(spark, source_dir).items()}


def silver_annual(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    frames = list(bronze_annual_frames(spark, source_dir).values())
    return silver.silver_annual(frames, bronze_dimension(spark, source_dir), strict=strict)


def silver_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_monthly(bronze_monthly(spark, source_dir), bronze_dimension(spark, source_dir))


def gold_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_total_by_disease(spark, silver_annual(spark, source_dir))


def gold_municipality_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.cases_by_municipality_year(silver_annual(spark, source_dir))


def gold_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.monthly_cases(silver_monthly(spark, source_dir))


def gold_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.cases_by_municipality(silver_annual(spark, source_dir))


ANNUAL_COLUMNS = (spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.KIND, "casos_ano", spec.BATCH)
MONTHLY_COLUMNS = (spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.MONTH, spec.KIND, "casos_mes", spec.BATCH)
