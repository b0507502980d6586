"""A small hand-made extract with the edge cases of the layer rules, and its expected gold.

All codes and names are made up for the test.
"""

import math

import pytest

from vigilake import jobs

NAN = float("nan")
DIM = [(" 350001 ", "SANTA BÁRBARA D'OESTE "), ("350002", "EMBU-GUAÇU"), ("220001", "BOM JESUS"),
       ("430001", "bom jesus"), ("530001", "BRASÍLIA")]
# doenca, code, ano, tipo, casos_ano, faixa_etaria_1_ano
ANNUAL_FULL = [
    ("dengue", "350001 ", "2007", "residencia", 10.0, 1.0),
    ("dengue", "350001", "2025", "residencia", 5.9, None),
    ("dengue", "350001", "2007", "notificacao", 99.0, 9.0),
    ("dengue", "350002", "2006", "residencia", 70.0, 0.0),
    ("dengue", "350002", "2026", "residencia", 80.0, 0.0),
    ("dengue", "350002", "2010", "residencia", None, None),
    ("dengue", "220001", "2010", "residencia", 7.0, 0.0),
    ("dengue", "430001", "2010", "residencia", 7.0, 0.0),
    ("dengue", "990001", "2010", "residencia", 3.0, 0.0),
    ("dengue", "220001", "2010", "Residencia", 40.0, 0.0),
    ("chagas", "220001", "2010", "residencia", 2.0, None),
    ("chagas", "220001", "2010", "residencia", 2.0, None),
]
ANNUAL_BASIC = [("colera", "430001", "2010", "notificacao", 1.0)]
MONTHLY = [
    ("dengue", "350001", "2007", "01", "residencia", 4.0),
    ("dengue", "350001", "2007", "01", "residencia", 1.0),
    ("dengue", "350001", "2007", "02", "residencia", 5.0),
    ("dengue", "350001", "2007", "01", "notificacao", 99.0),
    ("dengue", "990001", "2010", "12", "residencia", None),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("golden"))
    spark.createDataFrame(DIM, "codigo_municipio string, nome_municipio string").write.parquet(f"{d}/municipio.parquet")
    spark.createDataFrame([(r + (1,)) for r in ANNUAL_FULL],
                          "doenca string, codigo_municipio string, ano string, tipo_municipio string, "
                          "casos_ano double, faixa_etaria_1_ano double, id_lote bigint").write.parquet(
        f"{d}/notif_anual_completo.parquet")
    spark.createDataFrame([(r + (2,)) for r in ANNUAL_BASIC],
                          "doenca string, codigo_municipio string, ano string, tipo_municipio string, "
                          "casos_ano double, id_lote bigint").write.parquet(f"{d}/notif_anual_basico.parquet")
    spark.createDataFrame([(r + (3,)) for r in MONTHLY],
                          "doenca string, codigo_municipio string, ano string, mes string, tipo_municipio string, "
                          "casos_mes double, id_lote bigint").write.parquet(f"{d}/notif_mensal.parquet")
    spark.createDataFrame([(1, "dengue", "anual"), (3, "dengue", "mensal")], "id_lote bigint, doenca string, grao string") \
        .selectExpr("*", "timestamp'2011-01-01 00:00:00' AS carregado_em", "'ftp' AS origem",
                    "'x' AS arquivo", "CAST(NULL AS STRING) AS observacao").write.parquet(f"{d}/lote_carga.parquet")
    return d


def test_kpi(spark, golden):
    got = {r.doenca: r.total_casos for r in jobs.gold_kpi_total_by_disease(spark, golden).collect()}
    assert len(got) == 11
    assert got.pop("dengue") == 32 and got.pop("chagas") == 4
    assert all(v is None for v in got.values())


def test_municipality_year(spark, golden):
    got = sorted((r.doenca, r.codigo_municipio, r.ano, r.casos_ano)
                 for r in jobs.gold_cases_by_municipality_year(spark, golden).collect())
    assert got == sorted([("dengue", "350001", "2007", 10), ("dengue", "350001", "2025", 5),
                          ("dengue", "350002", "2010", 0), ("dengue", "220001", "2010", 7),
                          ("dengue", "430001", "2010", 7), ("dengue", "990001", "2010", 3),
                          ("chagas", "220001", "2010", 4)])


def test_monthly(spark, golden):
    got = sorted((r.codigo_municipio, r.ano, r.mes, r.casos_mes) for r in jobs.gold_monthly_cases(spark, golden).collect())
    assert got == [("350001", "2007", "01", 5), ("350001", "2007", "02", 5), ("990001", "2010", "12", 0)]


def test_municipality_all_years(spark, golden):
    assert jobs.gold_cases_by_municipality(spark, golden).count() == 6


def test_top50(spark, golden):
    got = [tuple(r) for r in jobs.top50_municipality_table(spark, golden).collect()]
    assert got == [(1, "350001", "Santa Bárbara D'Oeste", "SP", "Sudeste", 15),
                   (2, "220001", "Bom Jesus", "PI", "Nordeste", 7),
                   (3, "430001", "Bom Jesus", "RS", "Sul", 7),
                   (4, "990001", None, None, None, 3),
                   (5, "350002", "Embu-Guaçu", "SP", "Sudeste", 0)]
    top10 = [tuple(r) for r in jobs.top10_municipalities(spark, golden).collect()]
    assert top10 == [(a, b, c, f) for a, b, c, _, _, f in got[:10]]


def test_contradicting_filters_give_no_rows(spark, golden):
    assert jobs.top50_municipality_table(spark, golden, regiao="Sul", uf="SP").count() == 0


def test_tolerant_silver_supplies_zero(spark, golden):
    rows = jobs.silver_annual_tolerant(spark, golden).collect()
    assert len(rows) == 8 + 2 + 1
    assert {r.raca_branca for r in rows} == {0}
    assert all(isinstance(r.faixa_etaria_menor_1, int) for r in rows)


def test_strict_silver_rejects_sources_lacking_measures(spark, golden):
    # neither golden annual source carries all 23 breakdown measures
    assert jobs.silver_annual_strict(spark, golden).count() == 0


def test_bronze_rule_examples(spark, tmp_path):
    d = str(tmp_path)
    # made-up rows for the test: padded code, NULL keys, NaN and negative fractional measures
    spark.createDataFrame([("dengue", "\t350001\xa0", "2010", None, "residencia", -2.7, 1),
                           ("dengue", None, "2010", "01", None, NAN, 1),
                           ("dengue", "350001", None, "01", "residencia", 1.0, 1)],
                          "doenca string, codigo_municipio string, ano string, mes string, tipo_municipio string, "
                          "casos_mes double, id_lote bigint").write.parquet(f"{d}/notif_mensal.parquet")
    got = sorted(tuple(r) for r in jobs.bronze_monthly_load(spark, d).collect())
    assert got == sorted([("dengue", "350001", "2010", "0", "residencia", -2, 1),
                          ("dengue", "0", "2010", "01", "0", 0, 1)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unreadable_measure_fails(spark, ansi):
    from vigilake.functions.cleaning import bronze_rule
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("dengue", "350001", "2010", "residencia", "abc")],
                                   "doenca string, codigo_municipio string, ano string, tipo_municipio string, "
                                   "casos_ano string")
        with pytest.raises(Exception):
            bronze_rule(df, "anual").collect()
        ok = spark.createDataFrame([("dengue", "350001", "2010", "residencia", "-2.7"), ("dengue", "1", "2010", "r", None)],
                                   "doenca string, codigo_municipio string, ano string, tipo_municipio string, "
                                   "casos_ano string")
        assert sorted(r.casos_ano for r in bronze_rule(ok, "anual").collect()) == [-2, 0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_share_is_null_on_zero_total(spark, golden):
    rows = jobs.age_profile_by_disease(spark, golden).collect()
    assert all(r.parcela is None or not math.isnan(r.parcela) for r in rows)


def test_utc_date_ignores_session_zone(spark):
    from pyspark.sql import functions as F

    from vigilake.functions.text import utc_date
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.sql("SELECT timestamp'2010-01-01 01:30:00 UTC' AS t")
        assert str(df.select(utc_date(F.col("t"))).first()[0]) == "2010-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_year_predicates_tile_the_text_range():
    import duckdb

    from vigilake.sources.extracts import year_range_predicates
    # made-up year values, clean and dirty, for the test
    values = ["2006", "2007", "201", "2012 ", " 2015", "2O10", "15", "2025", "2025 ", "2026", None]
    con = duckdb.connect()
    con.execute("CREATE TABLE t(ano VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    hits = {}
    for p in year_range_predicates("ano"):
        for (v,) in con.execute(f"SELECT ano FROM t WHERE {p}").fetchall():
            hits[v] = hits.get(v, 0) + 1
    kept = {v for v in values if v is not None and "2007" <= v <= "2025"}
    assert set(hits) == kept and all(n == 1 for n in hits.values())


def test_numeric_year_column_uses_numeric_bounds(spark):
    from vigilake.functions.cleaning import bronze_rule
    df = spark.createDataFrame([("dengue", "350001", 2006, "residencia", 1.0), ("dengue", "350001", 2007, "residencia", 2.0),
                                ("dengue", "350001", 2025, "residencia", 3.0), ("dengue", "350001", None, "residencia", 4.0)],
                               "doenca string, codigo_municipio string, ano int, tipo_municipio string, casos_ano double")
    got = sorted((r.ano, r.casos_ano) for r in bronze_rule(df, "anual").collect())
    assert got == [("2007", 2), ("2025", 3)]
