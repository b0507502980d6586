"""Streaming ingest and incrementally maintained gold totals.

Sources are file streams over the extract tables; every query keeps a checkpoint under the
lake, so a stopped query resumes where it left off. Sinks are idempotent per micro-batch:
``foreachBatch`` writes each epoch to a directory named by its epoch id (a replayed epoch
overwrites its own output), which gives exactly-once results on a plain Parquet lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake import spec
from vigilake.functions.cleaning import bronze_rule, clean_dimension
from vigilake.operators import gold, silver
from vigilake.sources import extracts
from vigilake.sources.lake import Lake, open_files


def _stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of ``table`` as they land: ``<table>*.parquet`` in ``source_dir``, each
    a file or a folder of part files."""
    pattern = f"{source_dir}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class MonthlyBronzeStream:
    """Append the monthly source, cleaned by the bronze rule, to per-disease bronze tables."""

    def __init__(self, lake: Lake, name: str = "stream"):
        self.lake = lake
        self.root = f"{lake.root}/bronze_stream/{name}"
        self.checkpoint = f"{lake.root}/_checkpoints/bronze_stream_{name}"

    def _write_epoch(self, df: DataFrame, epoch_id: int) -> None:
        rows = bronze_rule(df, "mensal").withColumn("_tabela", F.concat(F.col(spec.DISEASE_COL), F.lit("_mensal")))
        staged = self.lake._scratch("staging")
        with open_files(df.sparkSession, len(spec.DISEASES)):
            rows.write.mode("errorifexists").partitionBy("_tabela").parquet(staged)
        fs, staged_p = self.lake._fs(staged)
        for status in fs.listStatus(staged_p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("_tabela="):
                table = name.split("=", 1)[1]
                self.lake._swap_in(f"{staged}/{name}", f"{self.root}/{table}/epoch={epoch_id}")
        self.lake._delete_own(staged)

    def run(self, source: DataFrame) -> None:
        """Process everything available now, then stop (restartable from the checkpoint)."""
        q = (source.writeStream.foreachBatch(self._write_epoch)
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        _run(q)

    def read(self) -> DataFrame:
        cols = (spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.MONTH, spec.KIND, "casos_mes", spec.BATCH)
        schema = ", ".join(f"{c} {'bigint' if c in ('casos_mes', spec.BATCH) else 'string'}" for c in cols)
        if not self.lake.exists(self.root):
            return self.lake.spark.createDataFrame([], schema)
        return self.lake.spark.read.schema(schema).parquet(f"{self.root}/*/epoch=*").select(*cols)


class RowsWithRecords:
    """Monthly rows with the load time and channel of their batch, from two independent streams.

    A batch record may come long before or after its rows, so neither stream waits for the
    other and no watermark gives up on a row. Each stream only appends, exactly once, to a table
    of its own; rows and records meet when they are read. There is a record for each batch, not
    for each row, so that join moves little.
    """

    RECORD_SCHEMA = T.StructType().add(spec.BATCH, "long").add("carregado_em", "timestamp").add("origem", "string")

    def __init__(self, lake: Lake):
        self.lake, self.rows = lake, MonthlyBronzeStream(lake, "rows_with_records")
        self.root, self.checkpoint = f"{lake.root}/bronze_stream/records", f"{lake.root}/_checkpoints/batch_records"

    def _write_epoch(self, records: DataFrame, epoch_id: int) -> None:
        staged = self.lake._scratch("staging")
        records.select(*self.RECORD_SCHEMA.names).write.mode("errorifexists").parquet(staged)
        self.lake._swap_in(staged, f"{self.root}/epoch={epoch_id}")

    def run(self, rows: DataFrame | None = None, records: DataFrame | None = None) -> None:
        """Take in what is available on either stream, then stop; restartable from the checkpoints."""
        if rows is not None:
            self.rows.run(rows)
        if records is not None:
            _run(records.writeStream.foreachBatch(self._write_epoch).option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())

    def read(self) -> DataFrame:
        """All rows so far; those whose record is still missing have no load time and channel."""
        if not self.lake.exists(self.root):
            records = self.lake.spark.createDataFrame([], self.RECORD_SCHEMA)
        else:
            records = self.lake.spark.read.schema(self.RECORD_SCHEMA).parquet(f"{self.root}/epoch=*")
        return self.rows.read().join(records.select(*self.RECORD_SCHEMA.names), spec.BATCH, "left").select(
            *(c for c in self.rows.read().columns), "carregado_em", "origem")

    def missing(self) -> DataFrame:
        """Rows that wait for the record of their batch, counted per batch and disease."""
        return self.read().where(F.col("carregado_em").isNull()).groupBy(spec.BATCH, spec.DISEASE_COL).agg(F.count(F.lit(1)).alias("linhas"))


class GoldStream:
    """A streaming aggregation maintained as a gold table.

    With ``keys`` the query runs in update mode: each epoch carries only the groups whose
    totals changed, and they are merged into the directories of the diseases they belong
    to (other diseases are not rewritten). A replayed epoch carries the same absolute
    totals, so the merge is idempotent. Without ``keys`` (small results such as the KPI)
    the complete result replaces the table every epoch, after ``finish``.
    """

    def __init__(self, lake: Lake, table: str, keys=None, schema: T.StructType | None = None, finish=None):
        self.lake = lake
        self.target = lake.gold_path(table)
        self.checkpoint = f"{lake.root}/_checkpoints/gold_{table}"
        self.keys, self.schema, self.finish = keys, schema, finish

    def _replace_epoch(self, df: DataFrame, epoch_id: int) -> None:
        out = self.finish(df) if self.finish else df
        self.lake.replace(out, self.target)

    def _merge_epoch(self, df: DataFrame, epoch_id: int) -> None:
        df = df.persist()  # read three times below; without this the stateful stage would run as often
        try:
            self._merge(df)
        finally:
            df.unpersist()
        self.lake.prune()

    def _merge(self, df: DataFrame) -> None:
        touched = [r[0] for r in df.select(spec.DISEASE_COL).distinct().collect()]
        if not touched:
            return
        current = self.lake.read_partitioned(self.target, self.schema).where(F.col(spec.DISEASE_COL).isin(*touched))
        cond = [current[k].eqNullSafe(df[k]) for k in self.keys]
        kept = current.join(df, cond, "left_anti")
        self.lake.replace_partitions_at(kept.unionByName(df.select(*self.schema.names)), self.target, touched, rebalance=True)

    def run(self, aggregated: DataFrame) -> None:
        mode, sink = ("update", self._merge_epoch) if self.keys else ("complete", self._replace_epoch)
        q = (aggregated.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        _run(q)

    def read(self) -> DataFrame:
        if self.keys:
            return self.lake.read_partitioned(self.target, self.schema)
        return self.lake.read(self.target)


MONTHLY_GOLD_KEYS = (spec.CODE, spec.NAME, spec.YEAR, spec.MONTH, spec.DISEASE_COL)
MONTHLY_GOLD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MONTHLY_GOLD_KEYS]
                                   + [T.StructField("casos_mes", T.LongType())])


def monthly_gold_stream(spark: SparkSession, source_dir: str, stream: DataFrame) -> DataFrame:
    """Monthly gold as a streaming aggregation: bronze rule, static name join, residents."""
    dim = clean_dimension(extracts.dimension(spark, source_dir))
    silver_rows = silver.silver_monthly(bronze_rule(stream, "mensal"), dim)
    return gold.monthly_cases(silver_rows)


def kpi_stream(spark: SparkSession, source_dir: str, streams: list[DataFrame]) -> DataFrame:
    """Resident annual totals per disease over the annual streams (before the NULL fill)."""
    dim = clean_dimension(extracts.dimension(spark, source_dir))
    frames = [bronze_rule(s, "anual").select(spec.DISEASE_COL, spec.CODE, spec.KIND, "casos_ano") for s in streams]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    joined = silver.attach_names(rows, dim)
    return gold.residents(joined).where(F.col(spec.DISEASE_COL).isin(*spec.DISEASES)).groupBy(
        spec.DISEASE_COL).agg(F.sum("casos_ano").cast("long").alias("total_casos"))


def complete_kpi(spark: SparkSession):
    """Turn the streamed totals into the 11-row KPI (NULL for diseases without rows)."""
    def finish(df: DataFrame) -> DataFrame:
        placeholders = extracts.diseases_frame(spark).select(spec.DISEASE_COL,
                                                             F.lit(None).cast("long").alias("total_casos"))
        return df.unionByName(placeholders).groupBy(spec.DISEASE_COL).agg(
            F.sum("total_casos").cast("long").alias("total_casos"))
    return finish


def load_windows(spark: SparkSession, source_dir: str, stream: DataFrame, window: str = "1 day",
                 lateness: str = "1100 days") -> DataFrame:
    """Cases per disease in load-time windows, closed once the watermark passes them.

    Monthly rows are stamped with their batch's load time by a stream-static join. Batches
    arrive up to three years out of order, so the default ``lateness`` waits longer than that
    and no row comes too late; windows within it stay open in the checkpoint for the next run.
    With a shorter one, rows of batches older than the watermark are left out.
    """
    batches = extracts.batches(spark, source_dir).select(spec.BATCH, "carregado_em")
    rows = bronze_rule(stream, "mensal").join(batches, spec.BATCH)
    return (rows.withWatermark("carregado_em", lateness)
            .groupBy(F.window("carregado_em", window), spec.DISEASE_COL)
            .agg(F.sum("casos_mes").cast("long").alias("casos"), F.count(F.lit(1)).alias("linhas"))
            .select(F.col("window.start").alias("inicio"), F.col("window.end").alias("fim"),
                    spec.DISEASE_COL, "casos", "linhas"))


def run_append(lake: Lake, aggregated: DataFrame, name: str) -> DataFrame:
    """Run an append-mode stream into a Parquet table (file sink, exactly-once)."""
    path = f"{lake.root}/stream_out/{name}"
    q = (aggregated.writeStream.outputMode("append").format("parquet")
         .option("path", path).option("checkpointLocation", f"{lake.root}/_checkpoints/{name}")
         .trigger(availableNow=True).start())
    _run(q)
    return lake.spark.read.schema(aggregated.schema).parquet(path)
