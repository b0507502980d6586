"""Silver layer: conform annual schemas, attach municipality names, cut keys to width.

Annual sources differ between diseases: the short schema has no race, outcome or zone
columns. The tolerant build supplies bigint 0 for every breakdown measure a source lacks;
the strict build refuses such a source. Conforming happens per source before the union,
since a union with missing columns would give NULL rather than 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.text import bounded
from vigilake.sources.broadcast import bounded_broadcast


class MissingMeasures(ValueError):
    """A strict silver build met a source without some breakdown measures."""

    def __init__(self, missing):
        self.missing = tuple(missing)
        super().__init__(f"source lacks breakdown measure(s): {', '.join(self.missing)}")


def absent_measures(columns) -> list[str]:
    """Source names of the breakdown measures missing from ``columns`` (case-insensitive)."""
    present = {c.lower() for c in columns}
    return [src for src, _ in spec.BREAKDOWN_MEASURES if src.lower() not in present]


def conform_annual(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Project a bronze annual frame onto the silver measure list (without names).

    Keys and ``casos_ano`` are required in both modes. Extra source columns are dropped.
    """
    by_lower = {c.lower(): c for c in bronze.columns}
    required = list(spec.KEYS["anual"]) + ["casos_ano", spec.DISEASE_COL]
    lacking = [c for c in required if c.lower() not in by_lower]
    if lacking:
        raise ValueError(f"annual source lacks required column(s) {lacking}")
    missing = absent_measures(bronze.columns)
    if strict and missing:
        raise MissingMeasures(missing)
    cols = [F.col(by_lower[c.lower()]).alias(c) for c in (spec.CODE, spec.YEAR, spec.KIND, "casos_ano")]
    for src, dst in spec.BREAKDOWN_MEASURES:
        if src.lower() in by_lower:
            cols.append(F.col(by_lower[src.lower()]).cast("long").alias(dst))
        else:
            cols.append(F.lit(0).cast("long").alias(dst))
    cols.append(F.col(by_lower[spec.DISEASE_COL]).alias(spec.DISEASE_COL))
    return bronze.select(*cols)


def attach_names(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left equi-join on the exact code: every matching dimension row yields a row.

    Unknown codes keep their rows with a NULL name; a code listed twice doubles its rows.
    The dimension is broadcast when its size bound holds, so the large side never shuffles
    (a hot municipality causes no skew).
    """
    dim = dimension.select(spec.CODE, spec.NAME).where(F.col(spec.CODE).isNotNull())
    return facts.join(bounded_broadcast(dim), on=spec.CODE, how="left")


def silver_annual(bronze_frames, dimension: DataFrame, strict: bool = False) -> DataFrame:
    """The 29-column annual silver table from one or more bronze annual frames."""
    conformed = [conform_annual(b, strict=strict) for b in bronze_frames]
    facts = reduce(DataFrame.unionByName, conformed)
    return attach_names(facts, dimension).select(*spec.SILVER_ANNUAL_COLUMNS)


def silver_monthly(bronze: DataFrame, dimension: DataFrame) -> DataFrame:
    """The 7-column monthly silver table: joined on the full code, then keys cut to width."""
    joined = attach_names(bronze.select(spec.CODE, spec.YEAR, spec.MONTH, spec.KIND, "casos_mes",
                                        spec.DISEASE_COL), dimension)
    return joined.select(
        bounded(F.col(spec.CODE), spec.CODE_WIDTH).alias(spec.CODE),
        F.col(spec.NAME),
        bounded(F.col(spec.YEAR), spec.YEAR_WIDTH).alias(spec.YEAR),
        bounded(F.col(spec.MONTH), spec.MONTH_WIDTH).alias(spec.MONTH),
        F.col(spec.KIND),
        F.col("casos_mes").cast("long").alias("casos_mes"),
        F.col(spec.DISEASE_COL),
    )
