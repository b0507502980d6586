"""Loads from source tables of one disease and grain, on small made-up tables."""

import pytest

from vigilake.plans import single_sources
from vigilake.sources.lake import Lake


def test_sources_with_other_columns_load(spark):
    lake = Lake.fresh(spark)
    numbers = spark.createDataFrame([(350001, 2010, 3, 1.9), (None, 2025, None, None), (350001, 2026, 1, 5.0), (350001, None, 1, 5.0)],
                                    "CODIGO_MUNICIPIO long, Ano long, mes long, casos_mes double")
    assert single_sources.load_source_table(lake, numbers, "malaria", "mensal") == 2
    rows = {tuple(r) for r in single_sources.read_source_table(lake, "malaria", "mensal").collect()}
    assert rows == {("malaria", "mensal", "350001", "2010", "3", None, 1), ("malaria", "mensal", "0", "2025", "0", None, 0)}
    assert single_sources.load_source_table(lake, numbers.limit(0), "malaria", "mensal") == 0
    assert single_sources.read_source_table(lake, "malaria", "mensal").collect() == []


def test_strict_silver_keeps_rows_of_a_disease_without_its_keys(spark):
    lake = Lake.fresh(spark)
    dimension = spark.createDataFrame([("350001", "Alfa")], "codigo_municipio string, nome_municipio string")
    whole = spark.createDataFrame([("350001", "2010", "03", "residencia", 2.0)],
                                  "codigo_municipio string, ano string, mes string, tipo_municipio string, casos_mes double")
    assert single_sources.silver_monthly_strict(lake, {"dengue": whole, "colera": whole}, dimension) == {}
    failed = single_sources.silver_monthly_strict(lake, {"dengue": whole.union(whole), "colera": whole.drop("mes", "tipo_municipio")}, dimension)
    assert failed == {"colera": ("mes", "tipo_municipio")}
    counts = dict(lake.read_silver("mensal").groupBy("doenca").count().collect())
    assert counts == {"dengue": 2, "colera": 1}
    unreadable = whole.withColumn("casos_mes", whole.mes.substr(1, 0))
    with pytest.raises(Exception):
        single_sources.silver_monthly_strict(lake, {"dengue": unreadable}, dimension)
    assert dict(lake.read_silver("mensal").groupBy("doenca").count().collect()) == counts
