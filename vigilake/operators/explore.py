"""Dashboard queries over gold: filter slices, rankings, filter options, header figures.

Filters combine with AND and apply before ranking; an omitted filter means "all". Rankings
are top-k sorts (``TakeOrderedAndProject``): each task keeps its own k best rows, so only
k rows per task reach the final merge, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.geo import with_geography


def slice_cases(gold_municipality_year: DataFrame, doenca: str | None = "dengue", ano: str | None = None,
                regiao: str | None = None, uf: str | None = None) -> DataFrame:
    """Municipality-year gold rows with uf and regiao that pass every given filter."""
    df = with_geography(gold_municipality_year)
    for column, value in ((spec.DISEASE_COL, doenca), (spec.YEAR, ano), ("regiao", regiao), ("uf", uf)):
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def _ranking_source(gold_municipality_year: DataFrame, gold_municipality: DataFrame, ano):
    if ano is not None:
        return gold_municipality_year.withColumnRenamed("casos_ano", "total_casos")
    return gold_municipality


def top_municipalities(gold_municipality_year: DataFrame, gold_municipality: DataFrame, k: int,
                       doenca: str | None = "dengue", ano: str | None = None, regiao: str | None = None,
                       uf: str | None = None, with_geo: bool = False) -> DataFrame:
    """The k municipalities with most resident cases under the filters, ranked from 1.

    Reads municipality-year gold when a year is given, the all-years table otherwise. Ties
    break by code, then name (NULL last); zero totals and NULL names stay eligible.
    """
    src = _ranking_source(gold_municipality_year, gold_municipality, ano)
    df = with_geography(src)
    for column, value in ((spec.DISEASE_COL, doenca), (spec.YEAR, ano), ("regiao", regiao), ("uf", uf)):
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    totals = df.groupBy(spec.CODE, spec.NAME).agg(F.sum("total_casos").cast("long").alias("total_casos"))
    order = [F.col("total_casos").desc(), F.col(spec.CODE).asc(), F.col(spec.NAME).asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if with_geo:
        ranked = with_geography(ranked)
        return ranked.select("rank", spec.CODE, spec.NAME, "uf", "regiao", "total_casos")
    return ranked.select("rank", spec.CODE, spec.NAME, "total_casos")


def filter_options(gold_municipality_year: DataFrame) -> DataFrame:
    """Distinct non-NULL values of the four dashboard filters, as (filtro, valor)."""
    df = with_geography(gold_municipality_year).select(spec.DISEASE_COL, spec.YEAR, "regiao", "uf")
    long = df.unpivot([], [spec.DISEASE_COL, spec.YEAR, "regiao", "uf"], "filtro", "valor")
    return long.where(F.col("valor").isNotNull()).distinct()


def monitored_disease_count(kpi: DataFrame) -> DataFrame:
    return kpi.agg(F.count_distinct(spec.DISEASE_COL).cast("long").alias("doencas"))


def ufs_for_region(gold_municipality_year: DataFrame, regiao: str | None = None) -> DataFrame:
    """The dashboard's cascading UF filter: (regiao, uf) pairs present in gold, narrowed to
    the chosen region (all regions when None). Codes of unknown states offer no choice."""
    df = with_geography(gold_municipality_year).where(F.col("uf").isNotNull())
    if regiao is not None:
        df = df.where(F.col("regiao") == F.lit(regiao))
    return df.select("regiao", "uf").distinct()


def rankings_for_every_filter(gold_municipality_year: DataFrame, k: int = 50) -> DataFrame:
    """The first k municipalities of every choice of disease, year, region and state that matches
    a row, where NULL stands for all. Each choice ranks as :func:`top_municipalities` does.

    Totals are summed once for each combination of disease and year; a municipality then enters
    the (at most four) choices of region and state that its code belongs to. Every task drops
    what cannot be among its first k before the ranking's shuffle.
    """
    keys = [F.col(c) for c in (spec.CODE, spec.NAME, spec.DISEASE_COL, spec.YEAR)]
    totals = gold_municipality_year.groupingSets([keys, keys[:3], [*keys[:2], keys[3]], keys[:2]], *keys).agg(F.sum("casos_ano").cast("long").alias("total_casos"))
    every = F.lit(None).cast("string")
    places = [F.struct(r.alias("regiao"), u.alias("uf")) for r, u in ((every, every), (F.col("regiao"), every), (every, F.col("uf")), (F.col("regiao"), F.col("uf")))]
    own = F.when(F.col("uf").isNull(), F.array(places[0])).otherwise(F.array(*places))
    choices = with_geography(totals).select(spec.CODE, spec.NAME, spec.DISEASE_COL, spec.YEAR, "total_casos", F.explode(own).alias("p")).select("*", "p.*")
    choice = [spec.DISEASE_COL, spec.YEAR, "regiao", "uf"]
    order = [F.col("total_casos").desc(), F.col(spec.CODE).asc(), F.col(spec.NAME).asc_nulls_last()]
    ranked = choices.withColumn("rank", F.row_number().over(Window.partitionBy(*choice).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(*choice, "rank", spec.CODE, spec.NAME, "total_casos")
