"""The raw extract tables: dimension, batches and the three fact sources.

A source directory holds one Parquet dataset per table (``<dir>/<table>.parquet``). The same
tables can come from a relational database through ``read_jdbc_table``; everything
downstream only sees DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import spec


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, spec.DIMENSION_SOURCE)


def batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, spec.BATCH_SOURCE)


def monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, spec.MONTHLY_SOURCE)


def annual_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both annual source tables, by name. Their schemas differ (full vs short breakdown)."""
    return {name: read_table(spark, source_dir, name) for name in spec.ANNUAL_SOURCES}


def single_source(spark: SparkSession, source_dir: str, disease: str, grain: str) -> DataFrame:
    """The source table that holds only one disease and grain."""
    return read_table(spark, source_dir, f"fonte_{disease}_{grain}")


def diseases_frame(spark: SparkSession) -> DataFrame:
    """The fixed list of monitored diseases, one row each, in canonical order."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in spec.DISEASES])).alias(spec.DISEASE_COL))


def year_range_predicates(column: str, first: str = spec.FIRST_YEAR, last: str = spec.LAST_YEAR) -> list[str]:
    """Disjoint text ranges that together cover exactly ``first <= column <= last``.

    One range per year start, so dirty values that still fall inside the text range (such
    as ``'201'`` or ``'2012 '``) land in exactly one partition. Assumes the database orders
    the column's text by code point, as the bronze year rule does.
    """
    years = [str(y) for y in range(int(first), int(last) + 1)]
    preds = [f"{column} >= '{a}' AND {column} < '{b}'" for a, b in zip(years, years[1:])]
    preds.append(f"{column} >= '{years[-1]}' AND {column} <= '{last}'")
    return preds


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    year_column: str | None = None) -> DataFrame:
    """Read a source table over JDBC, one partition per year range when ``year_column`` is set.

    The ranges are disjoint and cover the bronze year range exactly, so executors read the
    table in parallel, rows outside the range are never transferred, and no rows pass
    through the driver. Without a year column, the read is a single partition.
    """
    props = dict(properties or {})
    if year_column:
        return spark.read.jdbc(url, table, predicates=year_range_predicates(year_column), properties=props)
    return spark.read.jdbc(url, table, properties=props)


def tag_disease(df: DataFrame, disease: str) -> DataFrame:
    """Add the disease name as a constant column (for per-disease source tables)."""
    return df.withColumn(spec.DISEASE_COL, F.lit(disease))
