"""Bronze load that accepts only extract batches which arrived whole.

A batch with fewer rows than its extract declares is held back: its raw rows go to
``held/<source table>`` and none of them to bronze. Every run judges all batches again and
replaces the tables, so a held batch enters bronze once it is whole, and running twice on the
same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.operators.quality import batch_row_counts
from vigilake.plans import bronze
from vigilake.sources.lake import Lake


def judge_batches(batches: DataFrame, declared: DataFrame, monthly: DataFrame, annual: dict[str, DataFrame]) -> DataFrame:
    """Delivered against declared rows for each batch, with the resulting ``situacao``."""
    delivered = batch_row_counts(batches, monthly, list(annual.values())).withColumnRenamed("linhas", "entregues")
    both = delivered.join(declared.withColumnRenamed("linhas_declaradas", "declaradas"), spec.BATCH, "left")
    state = (F.when(F.col("declaradas").isNull(), "sem_declaracao").when(F.col("entregues") < F.col("declaradas"), "curto")
             .when(F.col("entregues") > F.col("declaradas"), "excedente").otherwise("completo"))
    return both.select(spec.BATCH, spec.DISEASE_COL, "grao", "declaradas", "entregues", state.alias("situacao"))


def load_whole_batches(lake: Lake, batches: DataFrame, declared: DataFrame, monthly: DataFrame, annual: dict[str, DataFrame]) -> DataFrame:
    """Load accepted batches into bronze and hold back short ones.

    Returns the verdict on each batch and ``carregadas``, the rows it has in bronze.
    """
    verdicts = f"{lake.root}/control/batches"
    lake.replace(judge_batches(batches, declared, monthly, annual), verdicts)
    report = lake.read(verdicts)

    def short(grain: str) -> DataFrame:
        return report.where((F.col("situacao") == "curto") & (F.col("grao") == grain)).select(spec.BATCH)

    for name, rows, grain in [(spec.MONTHLY_SOURCE, monthly, "mensal"), *((n, df, "anual") for n, df in annual.items())]:
        lake.replace(rows.join(short(grain), spec.BATCH, "left_semi"), f"{lake.root}/held/{name}")
    bronze.load_monthly(lake, monthly.join(short("mensal"), spec.BATCH, "left_anti"))
    bronze.load_annual(lake, {n: df.join(short("anual"), spec.BATCH, "left_anti") for n, df in annual.items()})

    loaded = None
    for grain in spec.GRAINS:
        counts = bronze.read_bronze_facts(lake, grain, [spec.BATCH]).groupBy(spec.BATCH).agg(F.count("*").alias("carregadas"))
        counts = counts.withColumn("grao", F.lit(grain))
        loaded = counts if loaded is None else loaded.unionByName(counts)
    return report.join(loaded, [spec.BATCH, "grao"], "left").select(
        spec.BATCH, spec.DISEASE_COL, "grao", "declaradas", "entregues", "situacao", F.coalesce("carregadas", F.lit(0)).alias("carregadas"))
