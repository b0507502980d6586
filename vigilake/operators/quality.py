"""Audits of the raw extracts and of the joins: data quality, schema drift, batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.cleaning import bronze_rule, year_in_range
from vigilake.functions.text import is_calendar_month, is_digits, is_four_digit_year, strip_space, utc_date
from vigilake.operators.silver import absent_measures
from vigilake.sources.broadcast import bounded_broadcast


def _is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def _fractional(c: Column) -> Column:
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return finite & ((c % F.lit(1.0)) != 0)


def source_quality_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Profile raw rows per source table and disease: missing, out-of-range, malformed."""
    frames = []
    for table, df in sources.items():
        monthly = spec.MONTH in df.columns
        measure = F.col("casos_mes" if monthly else "casos_ano").cast("double")
        code = F.col(spec.CODE)
        year = F.col(spec.YEAR)
        year_ok = is_four_digit_year(year) & year.between(F.lit(spec.FIRST_YEAR), F.lit(spec.LAST_YEAR))
        mes_bad = (F.count(F.when(~is_calendar_month(F.col(spec.MONTH)), 1)) if monthly
                   else F.lit(None)).cast("long")
        frames.append(df.groupBy(spec.DISEASE_COL).agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count(F.when(~F.coalesce(year_ok, F.lit(False)), 1)).alias("ano_fora"),
            F.count(F.when(code.isNull(), 1)).alias("codigo_nulo"),
            F.count(F.when(code.isNotNull() & ~is_digits(code, 6), 1)).alias("codigo_sujo"),
            mes_bad.alias("mes_invalido"),
            F.count(F.when(measure.isNull() | _is_nan(measure), 1)).alias("casos_nulos"),
            F.count(F.when(measure < 0, 1)).alias("casos_negativos"),
            F.count(F.when(_fractional(measure), 1)).alias("casos_fracionarios"),
        ).select(F.lit(table).alias("tabela"), "*"))
    return reduce(DataFrame.unionByName, frames)


def source_schema_audit(annual_sources: dict[str, DataFrame]) -> DataFrame:
    """Breakdown measures absent from each disease's annual source (schema read from footers)."""
    frames = []
    for df in annual_sources.values():
        missing = absent_measures(df.columns)
        diseases = df.select(spec.DISEASE_COL).distinct()
        if missing:
            frames.append(diseases.select(spec.DISEASE_COL,
                                          F.explode(F.array(*[F.lit(m) for m in missing])).alias("coluna")))
        else:
            frames.append(diseases.select(spec.DISEASE_COL, F.lit(None).cast("string").alias("coluna")).limit(0))
    return reduce(DataFrame.unionByName, frames)


def unmatched_municipality_codes(bronze_by_grain: dict[str, DataFrame], dimension: DataFrame) -> DataFrame:
    """Bronze codes with no equal cleaned dimension code, per grain and disease."""
    codes = dimension.where(F.col(spec.CODE).isNotNull()).select(spec.CODE).distinct()
    frames = []
    for grain, df in bronze_by_grain.items():
        frames.append(df.select(F.lit(grain).alias("grao"), spec.DISEASE_COL, spec.CODE,
                                F.col(spec.CASES[grain]).alias("casos")))
    facts = reduce(DataFrame.unionByName, frames)
    missing = facts.join(bounded_broadcast(codes), spec.CODE, "left_anti")
    return missing.groupBy("grao", spec.DISEASE_COL, spec.CODE).agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("casos").cast("long").alias("casos"))


def duplicate_dimension_codes(dimension: DataFrame) -> DataFrame:
    g = dimension.where(F.col(spec.CODE).isNotNull()).groupBy(spec.CODE).agg(
        F.count(F.lit(1)).alias("vezes"), F.count_distinct(spec.NAME).alias("nomes"))
    return g.where(F.col("vezes") > 1)


def monthly_exact_duplicates(monthly_source: DataFrame) -> DataFrame:
    """Rows identical in all seven columns (NULL = NULL, NaN = NaN), with their count."""
    keys = [spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.MONTH, spec.KIND]
    # Nearly all rows differ, so counting them before the shuffle would hold, and spill, almost
    # every row of a task without reducing anything. They are counted once, where copies meet.
    return (monthly_source.repartition(*keys, spec.BATCH).groupBy(*keys, "casos_mes", spec.BATCH)
            .agg(F.count(F.lit(1)).alias("copias")).where(F.col("copias") >= 2))


def _raw_cases(c: Column) -> Column:
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(None).cast("double")), F.lit(0.0))


def batch_row_counts(batches: DataFrame, monthly_source: DataFrame, annual_sources) -> DataFrame:
    """Rows and raw cases each batch delivered to the fact table its grain names.

    Fact rows are reduced to one row per (batch, grain) before meeting the batch table,
    so the join only sees batch-sized inputs.
    """
    parts = [monthly_source.select(spec.BATCH, F.lit("mensal").alias("grao"), _raw_cases(F.col("casos_mes")).alias("c"))]
    parts += [df.select(spec.BATCH, F.lit("anual").alias("grao"), _raw_cases(F.col("casos_ano")).alias("c"))
              for df in annual_sources]
    per_batch = reduce(DataFrame.unionByName, parts).groupBy(spec.BATCH, "grao").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("c").alias("_c"))
    j = batches.select(spec.BATCH, spec.DISEASE_COL, "grao", "carregado_em").join(
        per_batch, [spec.BATCH, "grao"], "left")
    return j.select(spec.BATCH, spec.DISEASE_COL, "grao", "carregado_em",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("linhas"),
                    F.coalesce(F.col("_c"), F.lit(0.0)).alias("casos"))


def late_rows_by_batch(batches: DataFrame, monthly_source: DataFrame, min_lag_years: int = 2) -> DataFrame:
    """Per monthly batch, rows reporting years at least ``min_lag_years`` before its load year.

    Rows are first counted per (batch, year), which bounds the join input by batches × years.
    """
    per_year = monthly_source.groupBy(spec.BATCH, spec.YEAR).agg(F.count(F.lit(1)).alias("_n"))
    b = batches.where(F.col("grao") == "mensal").select(spec.BATCH, spec.DISEASE_COL, "carregado_em")
    j = b.join(per_year, spec.BATCH, "left")
    late = is_four_digit_year(F.col(spec.YEAR)) & (
        F.col(spec.YEAR).cast("int") <= F.year(utc_date(F.col("carregado_em"))) - min_lag_years)
    return j.groupBy(spec.BATCH, spec.DISEASE_COL, "carregado_em").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("linhas"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("long").alias("atrasadas"))


# Monthly validation rules, in order; the first failing rule names the row's reason.
def monthly_violation(df: DataFrame) -> Column:
    year = F.col(spec.YEAR)
    casos = F.col("casos_mes").cast("double")
    return (F.when(~(is_four_digit_year(year) & year.between(F.lit(spec.FIRST_YEAR), F.lit(spec.LAST_YEAR))), "ano")
            .when(~is_calendar_month(F.col(spec.MONTH)), "mes")
            .when(~is_digits(strip_space(F.col(spec.CODE)), 6), "codigo")
            .when(F.col(spec.KIND).isNull(), "tipo")
            .when(casos.isNull() | _is_nan(casos) | (casos < 0) | _fractional(casos)
                  | (F.abs(casos) == F.lit(float("inf"))), "casos"))


def with_violation(monthly_source: DataFrame) -> DataFrame:
    return monthly_source.withColumn("motivo", monthly_violation(monthly_source))


def kpi_inflation_audit(kpi: DataFrame, annual_sources: list[DataFrame]) -> DataFrame:
    """Splits each disease's headline total into what repeated municipality codes add, what
    exact repeats of source rows add, and the rest.

    Equal source rows are counted before cleaning, so one aggregation gives both sums.
    """
    parts = []
    for raw in annual_sources:
        counted = (raw.where((F.col(spec.KIND) == spec.RESIDENCE) & year_in_range(F.col(spec.YEAR)))
                   .groupBy(*raw.columns).agg(F.count("*").alias("_times")))
        parts.append(bronze_rule(counted, "anual").select(spec.DISEASE_COL, "casos_ano", "_times"))
    sums = reduce(DataFrame.unionByName, parts).groupBy(spec.DISEASE_COL).agg(
        F.sum(F.col("casos_ano") * F.col("_times")).alias("_rows"), F.sum("casos_ano").alias("corrigido"))
    return kpi.withColumnRenamed("total_casos", "kpi").join(sums, spec.DISEASE_COL, "left").select(
        spec.DISEASE_COL, "kpi", (F.col("kpi") - F.col("_rows")).alias("por_dimensao"),
        (F.col("_rows") - F.col("corrigido")).alias("por_repeticao"), "corrigido")


def _one_left_out(code: Column) -> Column:
    """``code`` without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.char_length(code))
    return F.when(F.char_length(code) > 0, F.transform(places, lambda i: F.concat(
        F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.char_length(code))))).otherwise(F.array().cast("array<string>"))


def _numbered(variants: Column) -> Column:
    return F.transform(variants, lambda v, i: F.struct(i.cast("int").alias("place"), v.alias("rest")))


def municipality_code_suggestions(unmatched: DataFrame, dimension: DataFrame) -> DataFrame:
    """Known codes that differ from an unknown one by one inserted, deleted or replaced character.

    Two codes are that near when they are equal after leaving out the same character of both, or
    one character of the longer one. So codes meet in an equi-join on what is left; no pairs
    are compared. ``unmatched`` has rows ``codigo_municipio`` and ``linhas``, which are summed
    per code. A code near to none keeps one row without a suggestion.
    """
    unknown = unmatched.groupBy(spec.CODE).agg(F.sum("linhas").cast("long").alias("linhas"))
    known = dimension.where(F.col(spec.CODE).isNotNull()).select(F.col(spec.CODE).alias("sugestao")).distinct()

    def keys(code: str, kept: int, cut: int) -> Column:
        """Places from 0 on match replacements; ``kept`` marks the whole code, ``cut`` each shorter one."""
        shorter = _one_left_out(F.col(code))
        whole = F.array(F.struct(F.lit(kept).alias("place"), F.col(code).alias("rest")))
        longer = F.transform(F.array_distinct(shorter), lambda v: F.struct(F.lit(cut).alias("place"), v.alias("rest")))
        return F.inline(F.concat(_numbered(shorter), whole, longer))

    near = (unknown.select(spec.CODE, keys(spec.CODE, -1, -2)).join(known.select("sugestao", keys("sugestao", -2, -1)), ["place", "rest"])
            .select(spec.CODE, "sugestao").distinct())
    return unknown.join(near, spec.CODE, "left").select(spec.CODE, "sugestao", "linhas")
