"""Lake semantics: staged replacement, resume and status, stages, batch appends, merges."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from vigilake import jobs, spec
from vigilake.functions.cleaning import bronze_rule
from vigilake.plans import bronze as bronze_jobs
from vigilake.plans import layers, verified_batches
from vigilake.plans.incremental import BatchAppender, merge_batches, read_merged
from vigilake.sources import extracts
from vigilake.sources.lake import OPEN_FILES, Lake, open_files, side_by_side


@pytest.fixture()
def src(data_dir):
    return f"{data_dir}/sf0.001"


def test_failed_replace_keeps_previous_table(spark):
    lake = Lake.fresh(spark)
    path = lake.gold_path("t")
    lake.replace(spark.range(5), path)
    bad = spark.createDataFrame([("1",), ("x",)], "v string").select(F.col("v").cast("long").alias("id"))
    with pytest.raises(Exception):
        lake.replace(bad, path)
    assert sorted(r.id for r in lake.read(path).collect()) == [0, 1, 2, 3, 4]


def test_empty_frame_leaves_empty_table_with_schema(spark):
    lake = Lake.fresh(spark)
    path = lake.gold_path("e")
    assert lake.replace(spark.range(0), path) == 0
    assert lake.is_committed(path) and lake.read(path).columns == ["id"]


def test_resume_and_status(spark, src):
    lake = Lake.fresh(spark)
    bronze_jobs.full_load(lake, spark, src)
    fs, _ = lake._fs(lake.root)
    # missing table, empty table and a table whose commit marker is gone
    fs.delete(lake._jpath(lake.bronze_path("dengue_mensal")), True)
    lake.replace(lake.read(lake.bronze_path("chagas_mensal")).limit(0), lake.bronze_path("chagas_mensal"))
    fs.delete(lake._jpath(lake.bronze_path("malaria_anual") + "/_SUCCESS"), False)
    status = {t: (s, n) for t, s, n in bronze_jobs.status_report(lake)}
    assert status["dengue_mensal"] == ("FALTA", None)
    assert status["malaria_anual"] == ("FALTA", None)
    assert status["chagas_mensal"] == ("OK", 0)
    assert status["municipio"][0] == "OK"
    actions = {t: a for t, a, _ in bronze_jobs.resume_load(lake, spark, src)}
    assert actions["dengue_mensal"] == actions["malaria_anual"] == actions["chagas_mensal"] == "carregada"
    assert actions["dengue_anual"] == "ignorada"
    assert all(s == "OK" for _, s, _ in bronze_jobs.status_report(lake))


def test_tables_are_summed_with_their_rows(spark):
    lake = Lake.fresh(spark)
    paths = {"a": lake.silver_path("dengue", "anual"), "b": lake.gold_path("b"), "c": lake.gold_path("c")}
    lake.replace(spark.range(0, 100, 1, 4), paths["a"])
    lake.replace(spark.range(3).select(F.lit(None).cast("long").alias("id")), paths["b"])
    lake.replace(spark.range(0), paths["c"])
    assert lake.summed_tables(paths, "id") == {"a": (100, 4950), "b": (3, None), "c": (0, None)}


def test_unknown_stage_is_rejected_before_writing(spark, src):
    lake = Lake.fresh(spark)
    with pytest.raises(ValueError):
        layers.refresh_layers(lake, spark, src, "platinum")
    assert not lake.exists(lake.root)


def test_gold_refuses_missing_silver(spark, src):
    lake = Lake.fresh(spark)
    layers.refresh_layers(lake, spark, src, "all")
    before = lake.read(lake.gold_path("casos_mensais")).count()
    fs, _ = lake._fs(lake.root)
    fs.delete(lake._jpath(lake.silver_path("dengue", "mensal")), True)
    report = {t: s for t, s, _ in layers.refresh_gold(lake)}
    assert report["casos_mensais"] == "erro" and report["kpi_total_por_doenca"] == "ok"
    assert lake.read(lake.gold_path("casos_mensais")).count() == before


def test_gold_refresh_reads_annual_totals_from_few_files(spark, src):
    lake = Lake.fresh(spark)
    layers.refresh_layers(lake, spark, src, "all")
    partitions, context = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    context.setJobGroup("gold-refresh", "gold refresh")
    try:
        assert all(status == "ok" for _, status, _ in layers.refresh_gold(lake))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("gold-refresh") for s in tracker.getJobInfo(j).stageIds}
    tasks = [info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert tasks and max(tasks) < 300


def test_unreadable_annual_silver_leaves_annual_gold_and_builds_monthly(spark, src):
    lake = Lake.fresh(spark)
    layers.refresh_layers(lake, spark, src, "all")
    before = lake.read(lake.gold_path("casos_por_municipio")).count()
    lake.replace(spark.createDataFrame([("x",)], "casos_ano string"), lake.silver_path("dengue", "anual"))
    report = {t: s for t, s, _ in layers.refresh_gold(lake)}
    assert [t for t, s in report.items() if s == "ok"] == ["casos_mensais"] and len(report) == 4
    assert lake.read(lake.gold_path("casos_por_municipio")).count() == before


def test_second_refresh_gives_identical_tables(spark, src):
    lake = Lake.fresh(spark)
    first = layers.refresh_layers(lake, spark, src, "all")
    second = layers.refresh_layers(lake, spark, src, "all")
    assert first == second and len(first) == 49 and all(s == "ok" for _, _, s, _ in first)


def test_interrupted_batch_run_converges(spark, src):
    lake = Lake.fresh(spark)
    appender = BatchAppender(lake)
    batches, monthly = extracts.batches(spark, src), extracts.monthly(spark, src)
    appender.run(batches, monthly, stop_before_commit=True)
    assert appender.read().count() == 0
    appender.run(batches, monthly)
    appender.run(batches, monthly)
    expected = jobs.bronze_monthly_load(spark, src)
    assert sorted(map(tuple, appender.read().collect())) == sorted(map(tuple, expected.collect()))


def test_merge_is_order_independent_and_idempotent(spark, src):
    rows = bronze_rule(extracts.monthly(spark, src), "mensal")
    odd, even = rows.where(F.col("id_lote") % 2 == 1), rows.where(F.col("id_lote") % 2 == 0)
    lake = Lake.fresh(spark)
    a, b, c = (f"{lake.root}/m{i}" for i in range(3))
    merge_batches(lake, a, odd)
    merge_batches(lake, a, even)
    merge_batches(lake, b, even)
    merge_batches(lake, b, odd)
    merge_batches(lake, b, odd)
    merge_batches(lake, c, rows)
    ra, rb, rc = (sorted(map(tuple, read_merged(lake, p).collect())) for p in (a, b, c))
    assert ra == rb == rc


def test_merge_rewrites_only_touched_diseases(spark, src):
    rows = bronze_rule(extracts.monthly(spark, src), "mensal")
    lake = Lake.fresh(spark)
    target = f"{lake.root}/merged"
    merge_batches(lake, target, rows)
    fs, _ = lake._fs(target)
    before = {st.getPath().getName(): st.getModificationTime() for st in fs.listStatus(lake._jpath(target))}
    written = merge_batches(lake, target, rows.where(F.col("doenca") == "malaria"))
    after = {st.getPath().getName(): st.getModificationTime() for st in fs.listStatus(lake._jpath(target))}
    assert list(written) == ["malaria"]
    assert all(after[k] == before[k] for k in before if k != "doenca=malaria")


def test_replace_disease_keeps_others(spark, src):
    before = jobs.silver_annual_tolerant(spark, src)
    after = jobs.replace_disease_partition(spark, src, "malaria")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_strict_silver_reports_failures(spark, src):
    lake = Lake.fresh(spark)
    bronze_jobs.full_load(lake, spark, src)
    report = {t: s for t, s, _ in layers.refresh_silver(lake, strict=True, grains=("anual",))}
    basic = [d for d in spec.DISEASES if spec.ANNUAL_SOURCE_OF[d] == spec.ANNUAL_BASIC_SOURCE]
    assert all(report[f"{d}_anual"] == "erro" for d in basic)
    assert all(s == "ok" for t, s in report.items() if t.rsplit("_", 1)[0] not in basic)


def test_rebalanced_writes_hold_the_same_rows(spark, src):
    plain, balanced = Lake.fresh(spark, rebalance_writes=False), Lake.fresh(spark, rebalance_writes=True)
    a = bronze_jobs.load_monthly(plain, extracts.monthly(spark, src))
    b = bronze_jobs.load_monthly(balanced, extracts.monthly(spark, src))
    assert a == b
    cols = ("doenca", "codigo_municipio", "ano", "mes", "tipo_municipio", "casos_mes", "id_lote")
    ra = bronze_jobs.read_bronze_facts(plain, "mensal", cols).collect()
    rb = bronze_jobs.read_bronze_facts(balanced, "mensal", cols).collect()
    assert sorted(map(tuple, ra)) == sorted(map(tuple, rb))


def _files(lake, path):
    return lake.read(path).select("_metadata.file_name").distinct().count()


def test_fan_out_writes_do_not_move_rows_between_tasks(spark):
    lake = Lake.fresh(spark)
    targets = {"a": lake.gold_path("a"), "b": lake.gold_path("b")}
    rows = spark.range(0, 3000, 1, 3).withColumn("k", F.when(F.col("id") % 2 == 0, "a").otherwise("b"))
    assert lake.replace_fanout(rows, "k", targets) == {"a": 1500, "b": 1500}
    assert [_files(lake, t) for t in targets.values()] == [3, 3]


def test_silver_writes_do_not_move_rows_between_tasks(spark):
    lake = Lake.fresh(spark)
    rows = spark.range(0, 3000, 1, 3).withColumn("doenca", F.lit("dengue"))
    assert lake.replace_partitions(rows, "mensal", ["dengue"]) == {"dengue": 3000}
    assert _files(lake, lake.silver_path("dengue", "mensal")) == 3


def test_open_files_setting_ends_with_the_write(spark):
    before = spark.conf.get(OPEN_FILES, None)
    with pytest.raises(ValueError), open_files(spark, 11):
        assert spark.conf.get(OPEN_FILES) == "11"
        raise ValueError
    assert spark.conf.get(OPEN_FILES, None) == before


def test_rows_are_counted_per_file_before_paths_are_taken_apart(spark):
    lake = Lake.fresh(spark)
    paths = {"a": lake.gold_path("a"), "b": lake.gold_path("b")}
    lake.replace(spark.range(0, 1000, 1, 3), paths["a"])
    lake.replace(spark.range(0, 10, 1, 2), paths["b"])
    per_file = lake._file_totals(list(paths.values()), "id")
    assert sorted(r["rows"] for r in per_file.collect()) == [5, 5, 333, 333, 334]
    assert "regexp" not in per_file._jdf.queryExecution().optimizedPlan().toString()
    assert lake.count_tables(paths) == {"a": 1000, "b": 10}


def test_count_tables_with_only_empty_tables(spark):
    lake = Lake.fresh(spark)
    lake.empty_partition(lake.silver_path("colera", "anual"))
    lake.replace(spark.range(0), lake.gold_path("vazia"))
    counts = lake.count_tables({"a": lake.silver_path("colera", "anual"), "b": lake.gold_path("vazia")})
    assert counts == {"a": 0, "b": 0}


def test_unreadable_measure_fails_the_silver_build_by_name(spark, src, scratch):
    """One disease gets a measure that is no number (made up for the test)."""
    for table in ("municipio", "notif_anual_basico"):
        spark.read.parquet(f"{src}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    rows = spark.read.parquet(f"{src}/notif_anual_completo.parquet")
    broken = F.when(F.col("doenca") == "dengue", "many").otherwise(F.col("raca_branca").cast("string"))
    rows.withColumn("raca_branca", broken).write.parquet(f"{scratch}/notif_anual_completo.parquet")
    for job in (jobs.silver_annual_tolerant, jobs.silver_annual_strict):
        with pytest.raises(RuntimeError, match="dengue"):
            job(spark, scratch)


def test_second_resume_run_loads_only_empty_tables(spark, src):
    lake = Lake.fresh(spark)
    first = bronze_jobs.resume_load(lake, spark, src)
    second = bronze_jobs.resume_load(lake, spark, src)
    assert all(row[1] == "carregada" for row in first)
    assert {row[0]: row[1] for row in second} == {row[0]: "ignorada" if row[2] else "carregada" for row in first}


def test_appends_write_one_directory_per_run(spark, src):
    lake = Lake.fresh(spark)
    appender = BatchAppender(lake)
    appender.run(extracts.batches(spark, src), extracts.monthly(spark, src))
    fs, path = lake._fs(appender.table)
    assert len([s for s in fs.listStatus(path) if s.isDirectory()]) == 1


def test_pruning_bounds_storage_and_keeps_versions_of_other_runs(spark):
    lake = Lake.fresh(spark)
    path = lake.gold_path("t")
    lake.replace(spark.range(1), path)
    later = Lake(spark, lake.root)
    for n in (2, 3, 4):
        later.replace(spark.range(n), path)
    assert later.prune() == 2
    assert later.prune() == 0
    assert lake.read(path).count() == 4
    retired = spark.read.option("recursiveFileLookup", "true").parquet(f"{lake.root}/_retired")
    assert retired.count() == 1


def test_short_batch_is_held_until_it_is_whole(spark):
    # made up for the test: batch 1 declares two rows, and the second arrives late
    rows = [("dengue", "350001", "2020", "01", "residencia", 1.0, 1), ("dengue", "350001", "2020", "02", "residencia", 2.0, 1)]
    schema = "doenca string, codigo_municipio string, ano string, mes string, tipo_municipio string, casos_mes double, id_lote long"
    batches = spark.sql("select 1L id_lote, 'dengue' doenca, 'mensal' grao, timestamp'2020-03-01' carregado_em")
    declared = spark.sql("select 1L id_lote, 2L linhas_declaradas")
    annual = {spec.ANNUAL_FULL_SOURCE: spark.createDataFrame([], schema.replace("mes string, ", "").replace("casos_mes", "casos_ano"))}
    annual[spec.ANNUAL_BASIC_SOURCE] = annual[spec.ANNUAL_FULL_SOURCE]
    lake = Lake.fresh(spark)
    for sent, state, loaded, held in ((1, "curto", 0, 1), (2, "completo", 2, 0), (2, "completo", 2, 0)):
        report = verified_batches.load_whole_batches(lake, batches, declared, spark.createDataFrame(rows[:sent], schema), annual)
        assert [(r.situacao, r.carregadas) for r in report.collect()] == [(state, loaded)]
        assert lake.read(f"{lake.root}/held/{spec.MONTHLY_SOURCE}").count() == held


def test_silver_and_gold_refresh_leave_bronze_files_unchanged(spark, src):
    lake = Lake.fresh(spark)
    bronze_jobs.full_load(lake, spark, src)

    def files():
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{lake.root}/bronze")
        return {(r.path, r.modificationTime, r.length) for r in found.drop("content").collect()}

    before = files()
    for stage in ("silver", "gold"):
        assert all(status == "ok" for _, _, status, _ in layers.refresh_layers(lake, spark, src, stage))
    assert files() == before


def test_jobs_run_side_by_side_and_end_before_an_error(spark):
    before, met, ended = spark.conf.get(OPEN_FILES, None), Barrier(2, timeout=60), []

    def job(n):
        met.wait()  # passes only while the other job runs too
        with open_files(spark, n):
            ended.append((spark.range(n).count(), spark.conf.get(OPEN_FILES)))
        return n

    assert side_by_side(spark, lambda: job(2), lambda: job(3)) == [2, 3]
    assert sorted(ended) == [(2, "11"), (3, "11")] and spark.conf.get(OPEN_FILES, None) == before
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1 // 0, lambda: ended.append(spark.range(4).count()))
    assert ended[-1] == 4


def test_refreshes_load_monthly_and_annual_tables_at_the_same_time(spark, src, monkeypatch):
    met = Barrier(2, timeout=60)
    for name in ("load_monthly", "load_annual"):
        load = getattr(bronze_jobs, name)
        monkeypatch.setattr(bronze_jobs, name, lambda *args, load=load: (met.wait(), load(*args))[1])
    assert len(bronze_jobs.full_load(Lake.fresh(spark), spark, src)) == 23
