"""Streams resume from their checkpoints and end equal to the batch jobs."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vigilake import jobs
from vigilake.functions.cleaning import bronze_rule
from vigilake.streaming import jobs as streaming
from vigilake.sources.lake import Lake


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """A landing folder receiving the monthly extract in three files, plus the other tables."""
    d = str(tmp_path_factory.mktemp("landing"))
    src = f"{data_dir}/sf0.001"
    for t in ("municipio", "lote_carga", "notif_anual_completo", "notif_anual_basico"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{d}/{t}.parquet")
    parts = spark.read.parquet(f"{src}/notif_mensal.parquet").randomSplit([1.0, 1.0, 1.0], seed=7)
    staged = []
    for i, p in enumerate(parts):
        tmp = f"{d}/_parts/{i}"
        p.coalesce(1).write.parquet(tmp)
        staged.append(tmp)
    return d, src, staged


def _land(spark, folder, staged_dir, i):
    import glob
    import shutil
    f = glob.glob(f"{staged_dir}/part-*.parquet")[0]
    shutil.copy(f, f"{folder}/notif_mensal-{i}.parquet")


def test_ingest_restarts_without_loss_or_doubles(spark, landing):
    folder, src, staged = landing
    _land(spark, folder, staged[0], 0)
    lake = Lake.fresh(spark)
    job = streaming.MonthlyBronzeStream(lake)
    job.run(streaming._stream(spark, folder, "notif_mensal"))
    _land(spark, folder, staged[1], 1)
    _land(spark, folder, staged[2], 2)
    job.run(streaming._stream(spark, folder, "notif_mensal", max_files=1))
    job.run(streaming._stream(spark, folder, "notif_mensal"))
    expected = jobs.bronze_monthly_load(spark, src)
    assert sorted(map(tuple, job.read().collect())) == sorted(map(tuple, expected.collect()))

    gold = streaming.GoldStream(lake, "casos_mensais", keys=streaming.MONTHLY_GOLD_KEYS,
                                schema=streaming.MONTHLY_GOLD_SCHEMA)
    gold.run(streaming.monthly_gold_stream(spark, folder, streaming._stream(spark, folder, "notif_mensal", max_files=1)))
    want = jobs.gold_monthly_cases(spark, src)
    assert sorted(map(tuple, gold.read().select(*want.columns).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)


def test_kpi_stream_equals_batch(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    got = {r.doenca: r.total_casos for r in jobs.streaming_kpi_totals(spark, src).collect()}
    want = {r.doenca: r.total_casos for r in jobs.gold_kpi_total_by_disease(spark, src).collect()}
    assert got == want and len(got) == 11


def test_load_windows_lose_no_row_whatever_the_order_of_files(spark, data_dir, scratch):
    """Batches in id order, some of them years late: every closed window is complete."""
    src = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{src}/lote_carga.parquet").write.parquet(f"{scratch}/lote_carga.parquet")
    rows = spark.read.parquet(f"{src}/notif_mensal.parquet")
    rows.repartitionByRange(24, "id_lote").write.parquet(f"{scratch}/notif_mensal.parquet")
    for i, file in enumerate(sorted(Path(f"{scratch}/notif_mensal.parquet").glob("part-*"))):
        os.utime(file, (1e9 + i, 1e9 + i))  # a stream takes the oldest file first
    stream = streaming._stream(spark, scratch, "notif_mensal", max_files=1)
    closed = streaming.run_append(Lake.fresh(spark), streaming.load_windows(spark, scratch, stream), "janelas").collect()
    loaded = spark.read.parquet(f"{scratch}/lote_carga.parquet").select("id_lote", "carregado_em")
    whole = bronze_rule(rows, "mensal").join(loaded, "id_lote").groupBy(F.window("carregado_em", "1 day").alias("w"), "doenca").count()
    expected = {(r.w.start, r.doenca): r["count"] for r in whole.collect()}
    assert closed
    assert all(expected[r.inicio, r.doenca] == r.linhas for r in closed)
    last = max(r.inicio for r in closed)
    assert {k for k in expected if k[0] < last} <= {(r.inicio, r.doenca) for r in closed}


def test_streams_read_folders_of_part_files(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    for table in ("municipio", "notif_mensal"):
        spark.read.parquet(f"{src}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one, many = (jobs.streaming_bronze_monthly_ingest(spark, d) for d in (src, scratch))
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_rows_and_batch_records_meet_in_any_order(spark, data_dir, scratch):
    """Records that come before, after and between the rows, with a new object for each run."""
    src = f"{data_dir}/sf0.001"
    want = sorted(map(tuple, jobs.streaming_rows_with_batch_records(spark, src).collect()), key=str)
    for table in ("notif_mensal", "lote_carga"):
        for i, part in enumerate(spark.read.parquet(f"{src}/{table}.parquet").randomSplit([1.0, 1.0], seed=3)):
            part.write.parquet(f"{scratch}/{i}/{table}.parquet")
    # a stream follows one folder, in which the second halves land later
    lake, first, second = Lake.fresh(spark), f"{scratch}/0", f"{scratch}/1"
    streaming.RowsWithRecords(lake).run(rows=streaming._stream(spark, first, "notif_mensal"))
    job = streaming.RowsWithRecords(lake)
    assert job.missing().agg(F.sum("linhas")).first()[0] == job.read().count() > 0
    job.run(records=streaming._stream(spark, first, "lote_carga"))
    known = spark.read.parquet(f"{first}/lote_carga.parquet")
    assert job.missing().join(known, "id_lote").isEmpty() and not job.missing().isEmpty()
    for table in ("lote_carga", "notif_mensal"):
        os.rename(f"{second}/{table}.parquet", f"{first}/{table}-later.parquet")
    for _ in range(2):  # the second run finds nothing new
        streaming.RowsWithRecords(lake).run(streaming._stream(spark, first, "notif_mensal"), streaming._stream(spark, first, "lote_carga"))
    assert sorted(map(tuple, streaming.RowsWithRecords(lake).read().collect()), key=str) == want
