"""Gold layer: resident case totals by disease, municipality, year and month.

Only rows counted by municipality of residence enter gold (``tipo_municipio`` exactly
'residencia'; other values count the same cases by another location). Each table is one
scan of silver and one hash aggregation; Spark's partial aggregation combines rows map-side,
so a municipality holding a large share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.text import bounded
from vigilake.sources.extracts import diseases_frame


def residents(df: DataFrame) -> DataFrame:
    return df.where(F.col(spec.KIND) == F.lit(spec.RESIDENCE))


def annual_totals(silver_annual: DataFrame) -> DataFrame:
    """Resident cases by whole code, name, year and disease. The annual gold tables come out
    the same from these rows as from silver; their number is bounded by municipalities and years."""
    keys = [spec.CODE, spec.NAME, spec.YEAR, spec.KIND, spec.DISEASE_COL]
    return residents(silver_annual).groupBy(*keys).agg(F.sum("casos_ano").alias("casos_ano"))


def kpi_total_by_disease(spark: SparkSession, silver_annual: DataFrame) -> DataFrame:
    """One row per monitored disease; NULL total when the disease has no resident row.

    Instead of joining the totals back to the disease list, one NULL row per monitored
    disease is unioned into the aggregation input: SUM ignores it, yet keeps the group, so a
    disease without rows comes out NULL. One scan, one shuffle, no join.
    """
    rows = residents(silver_annual).where(F.col(spec.DISEASE_COL).isin(*spec.DISEASES)).select(
        spec.DISEASE_COL, F.col("casos_ano").cast("long").alias("casos_ano"))
    placeholders = diseases_frame(spark).select(spec.DISEASE_COL, F.lit(None).cast("long").alias("casos_ano"))
    return rows.unionByName(placeholders).groupBy(spec.DISEASE_COL).agg(
        F.sum("casos_ano").cast("long").alias("total_casos"))


def disease_total(silver_annual: DataFrame, disease: str) -> DataFrame:
    """Exactly one row: the disease and its resident annual total (NULL without rows)."""
    rows = residents(silver_annual).where(F.col(spec.DISEASE_COL) == F.lit(disease))
    return rows.agg(F.sum("casos_ano").cast("long").alias("total_casos")).select(
        F.lit(disease).alias(spec.DISEASE_COL), "total_casos")


def cases_by_municipality_year(silver_annual: DataFrame) -> DataFrame:
    """Sum by code, name, year and disease; keys cut to width after grouping."""
    g = residents(silver_annual).groupBy(spec.CODE, spec.NAME, spec.YEAR, spec.DISEASE_COL).agg(
        F.sum("casos_ano").alias("casos_ano"))
    return g.select(
        bounded(F.col(spec.CODE), spec.CODE_WIDTH).alias(spec.CODE),
        spec.NAME,
        bounded(F.col(spec.YEAR), spec.YEAR_WIDTH).alias(spec.YEAR),
        spec.DISEASE_COL,
        F.col("casos_ano").cast("long").alias("casos_ano"),
    )


def monthly_cases(silver_monthly: DataFrame) -> DataFrame:
    """Sum by code, name, year, month and disease (keys already cut in silver)."""
    g = residents(silver_monthly).groupBy(spec.CODE, spec.NAME, spec.YEAR, spec.MONTH,
                                          spec.DISEASE_COL).agg(F.sum("casos_mes").alias("casos_mes"))
    return g.select(spec.CODE, spec.NAME, spec.YEAR, spec.MONTH, spec.DISEASE_COL,
                    F.col("casos_mes").cast("long").alias("casos_mes"))


def cases_by_municipality(silver_annual: DataFrame) -> DataFrame:
    """Sum over all years by code, name and disease; code cut to width after grouping."""
    g = residents(silver_annual).groupBy(spec.CODE, spec.NAME, spec.DISEASE_COL).agg(
        F.sum("casos_ano").alias("total_casos"))
    return g.select(bounded(F.col(spec.CODE), spec.CODE_WIDTH).alias(spec.CODE), spec.NAME,
                    spec.DISEASE_COL, F.col("total_casos").cast("long").alias("total_casos"))
