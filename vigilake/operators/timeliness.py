"""What late extract batches do to published and recent figures.

Fact rows are summed per batch before they meet the batch table, so every join sees at most
one row for each key and batch.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.text import is_calendar_month, is_four_digit_year, utc_date
from vigilake.operators.gold import residents

#: Months after which a case month counts as complete.
COMPLETE_AFTER = 36


def _month_number(year: Column, month: Column) -> Column:
    return year.cast("int") * 12 + month.cast("int")


def nowcast_recent_months(bronze_monthly: DataFrame, batches: DataFrame) -> DataFrame:
    """Expected final cases of the latest 36 months per disease.

    Older months, which are complete, show what share of a month's cases arrives within so
    many months. Recent counts are divided by the share that their age lets expect.
    """
    rows = residents(bronze_monthly).where(is_four_digit_year(F.col(spec.YEAR)) & is_calendar_month(F.col(spec.MONTH)))
    rows = rows.groupBy(spec.DISEASE_COL, spec.YEAR, spec.MONTH, spec.BATCH).agg(F.sum("casos_mes").alias("casos"))
    loaded = utc_date(F.col("carregado_em"))
    rows = rows.join(batches.select(spec.BATCH, _month_number(F.year(loaded), F.month(loaded)).alias("_carga")), spec.BATCH)
    month = _month_number(F.col(spec.YEAR), F.col(spec.MONTH))
    latest = rows.agg(F.max("_carga")).scalar()
    rows = rows.groupBy(spec.DISEASE_COL, spec.YEAR, spec.MONTH, (latest - month).alias("idade"),
                        F.greatest(F.col("_carga") - month, F.lit(0)).alias("atraso")).agg(F.sum("casos").alias("casos"))

    arrived = rows.where((F.col("idade") >= COMPLETE_AFTER) & (F.col("atraso") < COMPLETE_AFTER)).groupBy(
        spec.DISEASE_COL, "atraso").agg(F.sum("casos").alias("casos"))
    recent = rows.where(F.col("idade").between(0, COMPLETE_AFTER - 1)).groupBy(
        spec.DISEASE_COL, spec.YEAR, spec.MONTH, "idade").agg(F.sum("casos").alias("observado"))
    both = recent.join(arrived, spec.DISEASE_COL, "left").groupBy(*recent.columns).agg(
        F.sum("casos").alias("_all"), F.sum(F.when(F.col("atraso") <= F.col("idade"), F.col("casos")).otherwise(0)).alias("_then"))
    share = F.when(F.col("_all") > 0, F.col("_then") / F.col("_all"))
    return both.withColumn("completude", share).select(
        spec.DISEASE_COL, spec.YEAR, spec.MONTH, "idade", "observado", "completude",
        F.when(F.col("completude") > 0, F.col("observado") / F.col("completude")).alias("estimado"))


def published_totals_revisions(bronze_annual: list[DataFrame], batches: DataFrame,
                               published: datetime = datetime(2025, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Municipality-year totals that batches loaded since ``published`` have changed."""
    key, rows = [spec.DISEASE_COL, spec.CODE, spec.YEAR], None
    for frame in bronze_annual:
        own = residents(frame).select(*key, spec.BATCH, "casos_ano")
        rows = own if rows is None else rows.unionByName(own)
    rows = rows.groupBy(*key, spec.BATCH).agg(F.sum("casos_ano").alias("casos"))
    before = F.col("carregado_em") < F.lit(published)
    totals = rows.join(batches.select(spec.BATCH, "carregado_em"), spec.BATCH).groupBy(*key).agg(
        F.sum(F.when(before, F.col("casos"))).alias("publicado"), F.sum("casos").alias("atual"),
        F.count_if(~before).alias("lotes"))
    change = F.col("atual") - F.coalesce("publicado", F.lit(0))
    return totals.where(change != 0).select(*key, "publicado", "atual", change.alias("diferenca"), "lotes")


def municipality_year_history(bronze_annual: list[DataFrame], batches: DataFrame) -> DataFrame:
    """Every value that a municipality's yearly total had, and from when to when it was valid.

    A batch changes a total when it is loaded; batches of the same instant count together. The
    rows of a total are thus its values in order, each valid until the next one begins.
    """
    keys = [spec.DISEASE_COL, spec.CODE, spec.YEAR]
    per_batch = [residents(df).groupBy(*keys, spec.BATCH).agg(F.sum("casos_ano").alias("casos_ano")) for df in bronze_annual]
    loaded = reduce(DataFrame.unionByName, per_batch).join(batches.select(spec.BATCH, "carregado_em"), spec.BATCH)
    in_order = Window.partitionBy(*keys).orderBy("carregado_em")
    values = (loaded.groupBy(*keys, "carregado_em").agg(F.sum("casos_ano").alias("casos_ano"))
              .withColumn("casos_ano", F.sum("casos_ano").over(in_order).cast("long"))
              .withColumn("before", F.lag("casos_ano").over(in_order)))
    changes = values.where(F.col("before").isNull() | (F.col("before") != F.col("casos_ano")))
    return changes.select(*keys, F.col("carregado_em").alias("valido_de"), F.lead("carregado_em").over(in_order).alias("valido_ate"), "casos_ano")
