"""Reports on the 23 breakdown measures of annual silver (age, sex, race, outcome, zone)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.geo import uf_of
from vigilake.operators.gold import residents


def _share(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(None).cast("double"))


def breakdown_long_format(silver_annual: DataFrame) -> DataFrame:
    """One row per silver row and measure: 23 × silver rows, repeats kept."""
    ids = [spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.KIND]
    return silver_annual.select(*ids, *spec.SILVER_MEASURES).unpivot(
        ids, list(spec.SILVER_MEASURES), "medida", "valor")


def _long_sums(df: DataFrame, columns, label: str, value: str = "casos") -> DataFrame:
    """Sum ``columns`` per disease, then turn the sums into (disease, label, value) rows."""
    sums = df.groupBy(spec.DISEASE_COL).agg(*[F.sum(c).cast("long").alias(c) for c in columns])
    return sums.unpivot([spec.DISEASE_COL], list(columns), label, value)


def age_profile_by_disease(silver_annual: DataFrame) -> DataFrame:
    """Resident cases per disease and age band, with each band's share of the ten bands."""
    res = residents(silver_annual)
    sums = res.groupBy(spec.DISEASE_COL).agg(*[F.sum(c).cast("long").alias(c) for c in spec.AGE_BANDS])
    total = sum((F.col(c) for c in spec.AGE_BANDS), F.lit(0))
    long = sums.withColumn("_total", total).unpivot([spec.DISEASE_COL, "_total"], list(spec.AGE_BANDS),
                                                     "faixa", "casos")
    return long.select(spec.DISEASE_COL, "faixa", "casos", _share(F.col("casos"), F.col("_total")).alias("parcela"))


def sex_distribution_by_disease(silver_annual: DataFrame) -> DataFrame:
    g = residents(silver_annual).groupBy(spec.DISEASE_COL, spec.YEAR).agg(
        F.sum("sexo_masculino").cast("long").alias("masculino"),
        F.sum("sexo_feminino").cast("long").alias("feminino"))
    return g.withColumn("razao", _share(F.col("masculino"), F.col("feminino")))


def race_distribution_by_disease(silver_annual: DataFrame) -> DataFrame:
    return _long_sums(residents(silver_annual), spec.RACE_COLUMNS, "raca")


def case_fatality_by_disease_year(silver_annual: DataFrame) -> DataFrame:
    g = residents(silver_annual).groupBy(spec.DISEASE_COL, spec.YEAR).agg(
        F.sum("casos_ano").cast("long").alias("casos"),
        F.sum("evolucao_obito_agravo").cast("long").alias("obitos"))
    return g.withColumn("letalidade", F.when(F.col("casos") > 0, F.col("obitos") / F.col("casos")))


def urban_rural_share_by_uf(silver_annual: DataFrame) -> DataFrame:
    g = (residents(silver_annual).withColumn("uf", uf_of(F.col(spec.CODE)))
         .groupBy(spec.DISEASE_COL, "uf").agg(F.sum("zona_urbana").cast("long").alias("urbana"),
                                              F.sum("zona_rural").cast("long").alias("rural")))
    return g.withColumn("parcela_urbana", _share(F.col("urbana"), F.col("urbana") + F.col("rural")))


def breakdown_sum_check(silver_annual: DataFrame) -> DataFrame:
    """Rows whose sex or age breakdown exceeds the row's case total, per disease."""
    sex = F.col("sexo_masculino") + F.col("sexo_feminino")
    age = sum((F.col(c) for c in spec.AGE_BANDS[1:]), F.col(spec.AGE_BANDS[0]))
    return silver_annual.groupBy(spec.DISEASE_COL).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(sex > F.col("casos_ano"), 1)).alias("sexo_excede"),
        F.count(F.when(age > F.col("casos_ano"), 1)).alias("idade_excede"))
