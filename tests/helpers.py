import datetime
import math
from collections import Counter

import duckdb

from vigilake import spec

TABLES = ("municipio", "lote_carga", "notif_mensal", "notif_anual_completo", "notif_anual_basico", "populacao", "lote_declarado",
          *(f"fonte_{d}_{g}" for d in spec.SINGLE_SOURCE_DISEASES for g in spec.GRAINS))


def duck(source_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows(values):
    return Counter(tuple(norm(x) for x in r) for r in values)


def assert_same(spark_df, con, sql):
    rel = con.sql(sql)
    assert spark_df.columns == rel.columns
    got, want = rows(spark_df.collect()), rows(rel.fetchall())
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])
