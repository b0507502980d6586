"""Incremental bronze jobs: per-batch appends with a commit ledger, latest-batch merges,
and the monthly quarantine.

Batch appends are exactly-once without a transactional table format: each run stages its
rows, moves one directory per batch into the table, and only then appends the batch ids to
a ledger. Readers see a batch only once the ledger lists it, and a rerun rewrites any batch
directory the ledger does not list, so an interrupted run neither loses nor doubles a batch.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake import spec
from vigilake.functions.cleaning import bronze_rule, measure_to_bigint, year_in_range
from vigilake.functions.text import is_calendar_month, is_digits, is_four_digit_year, strip_space
from vigilake.operators.quality import with_violation
from vigilake.sources.lake import Lake

MONTHLY_BRONZE_COLUMNS = (spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.MONTH, spec.KIND, "casos_mes", spec.BATCH)


class BatchAppender:
    """Appends monthly batches (``id_lote``) to a bronze table, each batch exactly once.

    Every run writes one directory; the ledger records which batches of which run count, so
    what an interrupted run left behind is never read.
    """

    def __init__(self, lake: Lake, name: str = "mensal_por_lote"):
        self.lake = lake
        self.table = f"{lake.root}/bronze_incremental/{name}"
        self.ledger = f"{lake.root}/bronze_incremental/_ledger_{name}"

    def committed(self) -> DataFrame:
        schema = T.StructType([T.StructField("run", T.StringType()), T.StructField(spec.BATCH, T.LongType())])
        if not self.lake.exists(self.ledger):
            return self.lake.spark.createDataFrame([], schema)
        return self.lake.spark.read.schema(schema).parquet(self.ledger)

    def pending(self, batches: DataFrame) -> DataFrame:
        monthly = batches.where(F.col("grao") == "mensal").select(spec.BATCH)
        return monthly.join(self.committed(), spec.BATCH, "left_anti")

    def run(self, batches: DataFrame, monthly_source: DataFrame, stop_before_commit: bool = False) -> int:
        """Load every pending batch; returns how many batches this run committed.

        ``stop_before_commit`` ends the run after the data moved but before the ledger
        write, which is where an interruption is most harmful.
        """
        todo = self.pending(batches).cache()
        try:
            rows = bronze_rule(monthly_source.join(todo, spec.BATCH, "left_semi"), "mensal")
            run = uuid.uuid4().hex
            rows.write.mode("errorifexists").parquet(f"{self.table}/run={run}")
            if stop_before_commit:
                return 0
            n = todo.count()
            todo.select(F.lit(run).alias("run"), spec.BATCH).write.mode("append").parquet(self.ledger)
            return n
        finally:
            todo.unpersist()

    def read(self) -> DataFrame:
        """Rows of committed batches only, with the bronze monthly columns."""
        schema = T.StructType([T.StructField(c, T.LongType() if c in ("casos_mes", spec.BATCH) else T.StringType())
                               for c in MONTHLY_BRONZE_COLUMNS])
        if not self.lake.exists(self.table):
            return self.lake.spark.createDataFrame([], schema)
        schema = schema.add("run", T.StringType())
        rows = self.lake.spark.read.schema(schema).option("basePath", self.table).parquet(self.table)
        return rows.join(self.committed(), ["run", spec.BATCH], "left_semi").select(*MONTHLY_BRONZE_COLUMNS)


MERGE_KEY = (spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.MONTH, spec.KIND)


def latest_batch_per_key(bronze_rows: DataFrame) -> DataFrame:
    """Per key, the highest batch carrying it and the sum of that batch's rows for the key.

    Rows are first reduced per (key, batch) map-side, then per key; the winner is chosen
    with ``max_by``, so the result does not depend on row or batch order.
    """
    per_batch = bronze_rows.groupBy(*MERGE_KEY, spec.BATCH).agg(F.sum("casos_mes").cast("long").alias("casos_mes"))
    return pick_latest(per_batch.withColumn("_novo", F.lit(1)))


def pick_latest(rows: DataFrame) -> DataFrame:
    """Keep, per key, the row of the highest batch; a tie prefers the incoming row."""
    best = F.max_by(F.struct("casos_mes", spec.BATCH), F.struct(spec.BATCH, "_novo"))
    return rows.groupBy(*MERGE_KEY).agg(best.alias("_w")).select(
        *MERGE_KEY, F.col("_w.casos_mes").alias("casos_mes"), F.col(f"_w.{spec.BATCH}").alias(spec.BATCH))


MERGED_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c in ("casos_mes", spec.BATCH) else T.StringType())
                              for c in MONTHLY_BRONZE_COLUMNS])


def merge_batches(lake: Lake, target: str, bronze_rows: DataFrame) -> dict[str, int]:
    """Upsert ``bronze_rows`` (one or more batches) into the merged table at ``target``.

    A later batch's rows replace earlier batches' rows for the same key; re-merging a batch
    already merged changes nothing. The table is split into one directory per disease and
    a merge rewrites only the diseases the incoming batches carry (staged, then swapped in);
    the others are not read or written. The incoming rows are reduced to the latest batch per
    key and staged in one pass, whose observed per-disease counts name the diseases to rewrite.
    Returns rows written per rewritten disease.
    """
    incoming = latest_batch_per_key(bronze_rows)
    staged = lake._scratch("staging")
    obs = Observation()
    metrics = [F.count(F.when(F.col(spec.DISEASE_COL) == F.lit(d), 1)).alias(f"n{i}") for i, d in enumerate(spec.DISEASES)]
    incoming.observe(obs, *metrics, F.count(F.lit(1)).alias("all")).write.mode("errorifexists").parquet(staged)
    got = obs.get
    touched = [d for i, d in enumerate(spec.DISEASES) if got[f"n{i}"] > 0]
    staged_rows = lake.spark.read.parquet(staged)
    if sum(got[f"n{i}"] for i in range(len(spec.DISEASES))) != got["all"]:
        touched = [r[0] for r in staged_rows.select(spec.DISEASE_COL).distinct().collect()]
    if not touched:
        lake._delete_own(staged)
        return {}
    current = lake.read_partitioned(target, MERGED_SCHEMA).where(F.col(spec.DISEASE_COL).isin(*touched))
    combined = current.select(*MERGE_KEY, "casos_mes", spec.BATCH).withColumn("_novo", F.lit(0)).unionByName(
        staged_rows.withColumn("_novo", F.lit(1)))
    written = lake.replace_partitions_at(pick_latest(combined).select(*MONTHLY_BRONZE_COLUMNS), target, touched, rebalance=True)
    lake._delete_own(staged)
    return written


def read_merged(lake: Lake, target: str) -> DataFrame:
    return lake.read_partitioned(target, MERGED_SCHEMA)


def quarantine(lake: Lake, monthly_source: DataFrame, quarantine_path: str, valid_path: str) -> dict[str, int]:
    """Split the monthly source in one pass: invalid rows (with the first broken rule) to the
    quarantine table, valid rows onward with their source columns unchanged."""
    checked = with_violation(monthly_source).withColumn(
        "_destino", F.when(F.col("motivo").isNull(), "validas").otherwise("quarentena"))
    return lake.replace_fanout(checked, "_destino", {"quarentena": quarantine_path, "validas": valid_path})


def mend_keys(monthly_source: DataFrame) -> DataFrame:
    """Monthly rows with the form of their keys mended, whether that changed any (``mendada``) and
    whether the row can then be counted (``valida``). Mending a mended row changes nothing."""
    keys = {c: strip_space(F.col(c)) for c in spec.KEYS["mensal"]}
    keys[spec.CODE] = F.regexp_replace(keys[spec.CODE], r"\.0\z", "")
    keys[spec.MONTH] = F.regexp_replace(keys[spec.MONTH], r"\A([0-9])\z", "0$1")
    keys[spec.KIND] = F.lower(keys[spec.KIND])
    kept = monthly_source.select("*", F.struct(*(c.alias(k) for k, c in keys.items())).alias("chaves"))
    year, code = F.col(f"chaves.{spec.YEAR}"), F.col(f"chaves.{spec.CODE}")
    valid = (is_four_digit_year(year) & year_in_range(year) & is_calendar_month(F.col(f"chaves.{spec.MONTH}"))
             & is_digits(code, 6) & F.col(f"chaves.{spec.KIND}").isNotNull())
    changed = reduce(Column.__or__, (~F.col(f"chaves.{k}").eqNullSafe(F.col(k)) for k in keys))
    return kept.select("*", changed.alias("mendada"), F.coalesce(valid, F.lit(False)).alias("valida"))


def load_mended(lake: Lake, monthly_source: DataFrame, target: str, quarantine_path: str) -> dict[str, int]:
    """Write rows whose keys are right or could be mended to ``target``, and all others as they
    came to the quarantine table."""
    # One table per outcome needs one schema: the source row and what was made of it.
    rows = mend_keys(monthly_source).withColumn("_destino", F.when(F.col("valida"), "validas").otherwise("quarentena"))
    return lake.replace_fanout(rows, "_destino", {"validas": target, "quarentena": quarantine_path})


def read_mended(lake: Lake, target: str) -> DataFrame:
    """The mended rows with bronze monthly columns, and ``mendada``."""
    rows = lake.read(target)
    cases = measure_to_bigint(F.col("casos_mes"), rows.schema["casos_mes"].dataType)
    return rows.select(spec.DISEASE_COL, *(F.col(f"chaves.{k}").alias(k) for k in spec.KEYS["mensal"]), cases.alias("casos_mes"), spec.BATCH, "mendada")
