"""Approximate operators against brute-force answers computed in pandas on the driver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilake import jobs
from vigilake.plans import derived


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def resident(spark, src):
    b = derived.bronze_monthly(spark, src)
    return b.where(F.col("tipo_municipio") == "residencia").toPandas()


def test_distinct_within_five_percent(spark, src, resident):
    exact = resident[resident.casos_mes > 0].groupby(["doenca", "ano"]).codigo_municipio.nunique()
    got = {(r.doenca, r.ano): r.municipios for r in jobs.approx_distinct_municipalities_by_disease_year(spark, src).collect()}
    assert set(got) == set(exact.index)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _rank_ok(values, got, p):
    v = np.sort(np.asarray(values))
    n = len(v)
    lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
    target = p * n
    return hi > 0 and got in set(v) and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_median_and_p90_ranks(spark, src, resident):
    for r in jobs.approx_median_monthly_cases(spark, src).collect():
        vals = resident[resident.doenca == r.doenca].casos_mes.values
        assert _rank_ok(vals, r.mediana, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_heavy_hitters(spark, src, resident):
    got = {(r.doenca, r.codigo_municipio): r.casos for r in jobs.approx_top_municipalities(spark, src).collect()}
    per = resident.groupby(["doenca", "codigo_municipio"]).casos_mes.sum()
    total = resident.groupby("doenca").casos_mes.sum()
    for (d, c), v in per.items():
        share = v / total[d] if total[d] else 0
        if share >= 0.01:
            assert (d, c) in got
        if (d, c) in got:
            assert share >= 0.009
            assert abs(got[(d, c)] - v) <= 0.01 * total[d]


def test_sample_is_reproducible_and_sized(spark, src):
    a = jobs.stratified_row_sample(spark, src)
    b = jobs.stratified_row_sample(spark, src)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    sizes = {r.doenca: r["count"] for r in a.groupBy("doenca").count().collect()}
    for r in derived.bronze_monthly(spark, src).sparkSession.read.parquet(f"{src}/notif_mensal.parquet") \
            .groupBy("doenca").count().collect():
        n, k = r["count"], sizes.get(r.doenca, 0)
        assert abs(k - 0.01 * n) <= 4 * np.sqrt(n * 0.01 * 0.99) + 1


def test_reporting_delay(spark, src):
    m = spark.read.parquet(f"{src}/notif_mensal.parquet").toPandas()
    lot = spark.read.parquet(f"{src}/lote_carga.parquet").toPandas()
    m = m[m.ano.fillna("").str.fullmatch(r"[0-9]{4}") & m.mes.fillna("").str.fullmatch(r"0[1-9]|1[0-2]")]
    m = m.merge(lot[["id_lote", "carregado_em"]], on="id_lote")
    start = (m.ano.astype(int) * 12 + m.mes.astype(int))
    nxt = [np.datetime64(f"{s // 12:04d}-{s % 12 + 1:02d}-01") for s in start]
    loaded = m.carregado_em.dt.tz_localize(None).values.astype("datetime64[D]") if m.carregado_em.dt.tz is not None \
        else m.carregado_em.values.astype("datetime64[D]")
    m["delay"] = (loaded - np.array(nxt, dtype="datetime64[D]")).astype(int)
    for r in jobs.reporting_delay_quantiles(spark, src).collect():
        vals = m[m.doenca == r.doenca].delay.values
        assert _rank_ok(vals, r.mediana_dias, 0.5) and _rank_ok(vals, r.p90_dias, 0.9)


def test_heavy_hitters_bound_with_small_summaries(spark, src, resident):
    from vigilake.operators.approx import approx_top_municipalities
    capacity, share = 40, 0.03
    out = approx_top_municipalities(derived.bronze_monthly(spark, src), share=share, capacity=capacity).collect()
    got = {(r.doenca, r.codigo_municipio): r.casos for r in out}
    per = resident.groupby(["doenca", "codigo_municipio"]).casos_mes.sum()
    total = resident.groupby("doenca").casos_mes.sum()
    positive = resident[resident.casos_mes > 0].groupby("doenca").casos_mes.sum()
    for (d, c), v in per.items():
        slack = positive.get(d, 0) / (capacity + 1)
        if total[d] and v >= share * total[d]:
            assert (d, c) in got
        if (d, c) in got:
            assert v >= share * total[d] - slack
            assert v - slack <= got[(d, c)] <= v


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    before, samples = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for size in ("128m", "100k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(map(str, jobs.stratified_row_sample(spark, f"{data_dir}/sf0.01").collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] and samples[0] == samples[1]
