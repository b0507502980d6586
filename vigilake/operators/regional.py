"""Gold totals rolled up by state and region, shares and per-state rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.geo import region_of_uf, uf_of, with_geography
from vigilake.functions.text import strip_space


def cases_by_uf_year(gold_municipality_year: DataFrame) -> DataFrame:
    return (gold_municipality_year.withColumn("uf", uf_of(F.col(spec.CODE)))
            .groupBy(spec.DISEASE_COL, "uf", spec.YEAR).agg(F.sum("casos_ano").cast("long").alias("casos")))


def incidence_by_uf_year(cases_by_uf: DataFrame, population: DataFrame) -> DataFrame:
    """Cases per 100,000 inhabitants, from cases per disease, state and year.

    A state's population is that of all its municipalities, whether or not they report. Of
    several values for a municipality and year the highest counts.
    """
    highest = (population.where(F.col("populacao").isNotNull())
               .groupBy(strip_space(F.col(spec.CODE)).alias(spec.CODE), spec.YEAR).agg(F.max("populacao").alias("populacao")))
    states = highest.groupBy(uf_of(F.col(spec.CODE)).alias("uf"), spec.YEAR).agg(F.sum("populacao").alias("populacao"))
    rate = F.when(F.col("populacao") > 0, F.col("casos") * 100000 / F.col("populacao"))
    return (cases_by_uf.where(F.col("uf").isNotNull()).join(states, ["uf", spec.YEAR], "left")
            .select(spec.DISEASE_COL, "uf", spec.YEAR, "casos", "populacao", rate.alias("incidencia")))


def cases_by_region_year(gold_municipality_year: DataFrame) -> DataFrame:
    return (gold_municipality_year.withColumn("regiao", region_of_uf(uf_of(F.col(spec.CODE))))
            .groupBy(spec.DISEASE_COL, "regiao", spec.YEAR).agg(F.sum("casos_ano").cast("long").alias("casos")))


def cases_by_uf_disease(gold_municipality: DataFrame) -> DataFrame:
    """State map: totals per disease and UF, and the number of codes with positive totals."""
    return (with_geography(gold_municipality)
            .groupBy(spec.DISEASE_COL, "uf", "regiao")
            .agg(F.sum("total_casos").cast("long").alias("total_casos"),
                 F.count_distinct(F.when(F.col("total_casos") > 0, F.col(spec.CODE))).cast("long")
                 .alias("municipios"))
            .select(spec.DISEASE_COL, "uf", "regiao", "total_casos", "municipios"))


def monthly_cases_by_uf(gold_monthly: DataFrame) -> DataFrame:
    return (gold_monthly.withColumn("uf", uf_of(F.col(spec.CODE)))
            .groupBy(spec.DISEASE_COL, "uf", spec.YEAR, spec.MONTH)
            .agg(F.sum("casos_mes").cast("long").alias("casos")))


def per_code(gold_municipality: DataFrame) -> DataFrame:
    """All-years totals summed over names per disease and code."""
    return gold_municipality.groupBy(spec.DISEASE_COL, spec.CODE).agg(
        F.sum("total_casos").cast("long").alias("total_casos"))


def municipality_share_of_national(gold_municipality: DataFrame) -> DataFrame:
    """Each code's share of its disease's national total (NULL when that total is 0).

    Disease totals come from a second, tiny aggregation joined back on the disease; AQE
    turns that join into a broadcast once it has measured the totals side.
    """
    codes = per_code(gold_municipality)
    totals = codes.groupBy(spec.DISEASE_COL).agg(F.sum("total_casos").alias("_national"))
    return codes.join(totals, spec.DISEASE_COL).select(
        spec.DISEASE_COL, spec.CODE, "total_casos",
        F.when(F.col("_national") != 0, F.col("total_casos") / F.col("_national")).alias("parcela"))


def top_municipalities_per_uf(gold_municipality: DataFrame, k: int = 5) -> DataFrame:
    """The k codes with most resident cases in each state, per disease.

    The ``row_number() <= k`` filter lets Spark plan a group limit: each task keeps only its
    k best rows per (disease, state) before the shuffle.
    """
    codes = per_code(gold_municipality).withColumn("uf", uf_of(F.col(spec.CODE))).where(F.col("uf").isNotNull())
    w = Window.partitionBy(spec.DISEASE_COL, "uf").orderBy(F.col("total_casos").desc(), F.col(spec.CODE).asc())
    return (codes.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(spec.DISEASE_COL, "uf", "rank", spec.CODE, "total_casos"))


def dengue_series_combined(gold_municipality_year: DataFrame) -> DataFrame:
    """Old and current dengue series side by side per code and year (0 when absent)."""
    d = gold_municipality_year.where(F.col(spec.DISEASE_COL).isin("dengue_antigo", "dengue"))
    g = d.groupBy(spec.CODE, spec.YEAR).agg(
        F.sum(F.when(F.col(spec.DISEASE_COL) == "dengue_antigo", F.col("casos_ano")).otherwise(0)).cast("long")
        .alias("antigo"),
        F.sum(F.when(F.col(spec.DISEASE_COL) == "dengue", F.col("casos_ano")).otherwise(0)).cast("long")
        .alias("atual"))
    return g.withColumn("total", F.col("antigo") + F.col("atual"))


def annual_monthly_reconciliation(gold_municipality_year: DataFrame, gold_monthly: DataFrame) -> DataFrame:
    """Keys where resident annual and summed monthly totals disagree.

    Both sides go through one union and one aggregation instead of a full outer join, so
    each side is reduced map-side and shuffled once.
    """
    keys = [spec.DISEASE_COL, spec.CODE, spec.YEAR]
    annual = gold_municipality_year.select(*keys, F.col("casos_ano").alias("anual"),
                                           F.lit(None).cast("long").alias("mensal"))
    monthly = gold_monthly.select(*keys, F.lit(None).cast("long").alias("anual"), F.col("casos_mes").alias("mensal"))
    g = annual.unionByName(monthly).groupBy(*keys).agg(F.sum("anual").cast("long").alias("anual"),
                                                       F.sum("mensal").cast("long").alias("mensal"))
    diff = F.coalesce(F.col("anual"), F.lit(0)) - F.coalesce(F.col("mensal"), F.lit(0))
    return g.withColumn("diferenca", diff).where(F.col("diferenca") != 0)


def municipalities_without_cases(dimension: DataFrame, gold_municipality: DataFrame) -> DataFrame:
    """Per disease, dimension codes with no positive resident total over the period.

    The (disease, code) candidates are generated by exploding the disease list on each code
    (no cross join); positive totals are removed with an anti join.
    """
    codes = dimension.where(F.col(spec.CODE).isNotNull()).select(spec.CODE).distinct()
    pairs = codes.select(F.explode(F.array(*[F.lit(d) for d in spec.DISEASES])).alias(spec.DISEASE_COL), spec.CODE)
    positive = per_code(gold_municipality).where(F.col("total_casos") > 0).select(spec.DISEASE_COL, spec.CODE)
    return pairs.join(positive, [spec.DISEASE_COL, spec.CODE], "left_anti")


def gold_totals_consistency(kpi: DataFrame, gold_municipality_year: DataFrame, gold_municipality: DataFrame) -> DataFrame:
    """Per disease: KPI total against the sums of the two municipality gold tables."""
    cols = ("kpi", "por_ano", "por_municipio")

    def part(df, value, which):
        return df.where(F.col(spec.DISEASE_COL).isin(*spec.DISEASES)).select(
            spec.DISEASE_COL, *[(F.col(value) if c == which else F.lit(None)).cast("long").alias(c) for c in cols])

    u = part(kpi, "total_casos", "kpi").unionByName(part(gold_municipality_year, "casos_ano", "por_ano")) \
        .unionByName(part(gold_municipality, "total_casos", "por_municipio"))
    g = u.groupBy(spec.DISEASE_COL).agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    same = (F.col("kpi") == F.col("por_ano")) & (F.col("por_ano") == F.col("por_municipio"))
    none = F.col("kpi").isNull() & F.col("por_ano").isNull() & F.col("por_municipio").isNull()
    return g.withColumn("iguais", F.coalesce(same, F.lit(False)) | none)


def top_municipalities_by_region(gold_municipality: DataFrame, k: int = 5) -> DataFrame:
    """The k codes with most resident cases in each region, per disease (unknown states left out)."""
    codes = per_code(gold_municipality).withColumn("regiao", region_of_uf(uf_of(F.col(spec.CODE)))) \
        .where(F.col("regiao").isNotNull())
    w = Window.partitionBy(spec.DISEASE_COL, "regiao").orderBy(F.col("total_casos").desc(), F.col(spec.CODE).asc())
    return (codes.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(spec.DISEASE_COL, "regiao", "rank", spec.CODE, "total_casos"))


def smoothed_municipal_incidence(gold_municipality_year: DataFrame, population: DataFrame) -> DataFrame:
    """Cases per 100,000 inhabitants per disease, municipality and year, as observed and smoothed.

    A small municipality's rate says little: one case more or less moves it far. So each rate is
    drawn toward the national one of that disease and year, the more so the larger its chance
    error is beside the true spread between municipalities (an empirical Bayes estimate from
    the moments of all rates). Every municipality with inhabitants takes part, also without cases.
    """
    keys = [spec.DISEASE_COL, spec.CODE, spec.YEAR]
    people = (population.where((F.col("populacao") > 0) & F.col(spec.CODE).isNotNull() & F.col(spec.YEAR).isNotNull())
              .groupBy(strip_space(F.col(spec.CODE)).alias(spec.CODE), spec.YEAR).agg(F.max("populacao").alias("populacao")))
    every = people.select(F.explode(F.array(*map(F.lit, spec.DISEASES))).alias(spec.DISEASE_COL), "*")
    cases = gold_municipality_year.groupBy(*keys).agg(F.sum("casos_ano").cast("long").alias("casos"))
    rates = every.join(cases, keys, "left").withColumn("casos", F.coalesce("casos", F.lit(0).cast("long")))

    # The spread follows from sums alone: sum(n * (c/n - m)^2) = sum(c^2 / n) - m * sum(c).
    c, n = F.col("casos").cast("double"), F.col("populacao").cast("double")
    national = rates.groupBy(spec.DISEASE_COL, spec.YEAR).agg(
        (F.sum("casos") / F.sum("populacao")).alias("m"), F.sum("populacao").alias("n"), F.sum("casos").alias("c"),
        F.sum(c * c / n).alias("squares"), F.count(F.lit(1)).alias("k"))
    spread = (F.col("squares") - F.col("m") * F.col("c") - F.col("m") * F.col("k")) / F.col("n")
    national = national.select(spec.DISEASE_COL, spec.YEAR, "m", spread.alias("a"))
    own = c / n
    weight = F.when((F.col("m") > 0) & (F.col("a") > 0), F.col("a") / (F.col("a") + F.col("m") / n)).otherwise(0.0)
    return rates.join(national, [spec.DISEASE_COL, spec.YEAR]).select(
        *keys, "casos", "populacao", (100000 * own).alias("incidencia"), (100000 * (F.col("m") + weight * (own - F.col("m")))).alias("suavizada"))
