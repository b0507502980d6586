"""DuckDB SQL stating what each job and report in ``vigilake.jobs`` returns.

The extract tables are registered as views under their names. ``LAYERS_SQL`` is a WITH
clause defining the cleaned dimension, bronze, silver and gold; each report appends its own
SELECT. Tests run these statements and compare them with the Spark plans, so the SQL is an
independent statement of what each query returns.
"""

from __future__ import annotations

from vigilake import spec

_STRIP = r"regexp_replace({x}, '^[\s\x0b\p{{Z}}\x1c-\x1f\x85]+|[\s\x0b\p{{Z}}\x1c-\x1f\x85]+$', '', 'g')"
_CASED = r"\p{Ll}\p{Lu}\p{Lt}"


def _strip_sql(x: str) -> str:
    return _STRIP.format(x=x)


def _title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '[{_CASED}]+|[^{_CASED}]+'), "
            f"lambda r: upper(substring(r, 1, 1)) || lower(substring(r, 2))), '')")


def _measure_sql(x: str) -> str:
    return f"CAST(trunc(CASE WHEN isnan(coalesce({x}, 0)) THEN 0 ELSE coalesce({x}, 0) END) AS BIGINT)"


def _bronze_annual_sql(table: str, present) -> str:
    code = _strip_sql("coalesce(codigo_municipio, '0')")
    cols = [spec.DISEASE_COL, f"{code} AS codigo_municipio",
            "coalesce(ano, '0') AS ano", "coalesce(tipo_municipio, '0') AS tipo_municipio",
            f"{_measure_sql('casos_ano')} AS casos_ano"]
    for src, dst in spec.BREAKDOWN_MEASURES:
        cols.append(f"{_measure_sql(src)} AS {dst}" if src in present else f"CAST(0 AS BIGINT) AS {dst}")
    cols.append("id_lote")
    return (f"SELECT {', '.join(cols)} FROM {table} "
            f"WHERE ano BETWEEN '{spec.FIRST_YEAR}' AND '{spec.LAST_YEAR}'")


_BASIC_PRESENT = {src for src, _ in spec.BREAKDOWN_MEASURES[:12]}
_FULL_PRESENT = {src for src, _ in spec.BREAKDOWN_MEASURES}
_MEASURES = ", ".join(f"b.{m}" for m in spec.SILVER_MEASURES)
_CODE_SQL = _strip_sql("coalesce(codigo_municipio, '0')")
_DISEASES_SQL = ", ".join(f"'{d}'" for d in spec.DISEASES)

LAYERS_SQL = f"""
WITH
dim AS (
  SELECT {_strip_sql('codigo_municipio')} AS codigo_municipio,
         {_title_sql(_strip_sql('nome_municipio'))} AS nome_municipio
  FROM municipio),
b_anual AS (
  {_bronze_annual_sql(spec.ANNUAL_FULL_SOURCE, _FULL_PRESENT)}
  UNION ALL
  {_bronze_annual_sql(spec.ANNUAL_BASIC_SOURCE, _BASIC_PRESENT)}),
b_mensal AS (
  SELECT doenca, {_CODE_SQL} AS codigo_municipio,
         coalesce(ano, '0') AS ano, coalesce(mes, '0') AS mes, coalesce(tipo_municipio, '0') AS tipo_municipio,
         {_measure_sql('casos_mes')} AS casos_mes, id_lote
  FROM notif_mensal WHERE ano BETWEEN '{spec.FIRST_YEAR}' AND '{spec.LAST_YEAR}'),
silver_anual AS (
  SELECT b.codigo_municipio, d.nome_municipio, b.ano, b.tipo_municipio, b.casos_ano, {_MEASURES}, b.doenca
  FROM b_anual b LEFT JOIN dim d ON b.codigo_municipio = d.codigo_municipio),
silver_mensal AS (
  SELECT substring(b.codigo_municipio, 1, 10) AS codigo_municipio, d.nome_municipio,
         substring(b.ano, 1, 4) AS ano, substring(b.mes, 1, 2) AS mes, b.tipo_municipio, b.casos_mes, b.doenca
  FROM b_mensal b LEFT JOIN dim d ON b.codigo_municipio = d.codigo_municipio),
res_anual AS (SELECT * FROM silver_anual WHERE tipo_municipio = 'residencia'),
diseases AS (SELECT unnest([{_DISEASES_SQL}]) AS doenca),
gold_kpi AS (
  SELECT s.doenca, CAST(t.total AS BIGINT) AS total_casos
  FROM diseases s LEFT JOIN (SELECT doenca, sum(casos_ano) AS total FROM res_anual GROUP BY doenca) t
  ON s.doenca = t.doenca),
gold_mun_ano AS (
  SELECT substring(c, 1, 10) AS codigo_municipio, n AS nome_municipio, substring(a, 1, 4) AS ano, doenca,
         CAST(s AS BIGINT) AS casos_ano
  FROM (SELECT codigo_municipio AS c, nome_municipio AS n, ano AS a, doenca, sum(casos_ano) AS s
        FROM res_anual GROUP BY 1, 2, 3, 4)),
gold_mensal AS (
  SELECT codigo_municipio, nome_municipio, ano, mes, doenca, CAST(sum(casos_mes) AS BIGINT) AS casos_mes
  FROM silver_mensal WHERE tipo_municipio = 'residencia' GROUP BY 1, 2, 3, 4, 5),
gold_mun AS (
  SELECT substring(c, 1, 10) AS codigo_municipio, n AS nome_municipio, doenca, CAST(s AS BIGINT) AS total_casos
  FROM (SELECT codigo_municipio AS c, nome_municipio AS n, doenca, sum(casos_ano) AS s
        FROM res_anual GROUP BY 1, 2, 3)),
geo AS ({' UNION ALL '.join(f"SELECT '{c}' AS codigo_uf, '{u}' AS uf, '{r}' AS regiao" for c, u, r in spec.STATES)})
"""

BRONZE_MUNICIPALITY_LOAD_SQL = LAYERS_SQL + "SELECT codigo_municipio, nome_municipio FROM dim"
BRONZE_ANNUAL_LOAD_SQL = LAYERS_SQL + (
    "SELECT doenca, codigo_municipio, ano, tipo_municipio, casos_ano, id_lote FROM b_anual")
BRONZE_MONTHLY_LOAD_SQL = LAYERS_SQL + (
    "SELECT doenca, codigo_municipio, ano, mes, tipo_municipio, casos_mes, id_lote FROM b_mensal")
SILVER_ANNUAL_SQL = LAYERS_SQL + "SELECT * FROM silver_anual"
SILVER_MONTHLY_SQL = LAYERS_SQL + "SELECT * FROM silver_mensal"
GOLD_KPI_SQL = LAYERS_SQL + "SELECT * FROM gold_kpi"
GOLD_MUNICIPALITY_YEAR_SQL = LAYERS_SQL + "SELECT * FROM gold_mun_ano"
GOLD_MONTHLY_SQL = LAYERS_SQL + "SELECT * FROM gold_mensal"
GOLD_MUNICIPALITY_SQL = LAYERS_SQL + "SELECT * FROM gold_mun"

# Report statements over the layers, by what they compute.
_RES_ANUAL = "res_anual"
_GEO = "LEFT JOIN geo g ON substring(x.codigo_municipio, 1, 2) = g.codigo_uf"
_VALID_MONTH = ("regexp_full_match(coalesce(ano, ''), '[0-9]{4}') "
                "AND regexp_full_match(coalesce(mes, ''), '0[1-9]|1[0-2]')")
_AGE = list(spec.AGE_BANDS)
_RACE = list(spec.RACE_COLUMNS)


def _unpivot_sums(cols, label):
    return " UNION ALL ".join(f"SELECT doenca, '{c}' AS {label}, CAST(sum({c}) AS BIGINT) AS casos "
                              f"FROM res_anual GROUP BY doenca" for c in cols)


BREAKDOWN_LONG_FORMAT_SQL = LAYERS_SQL + " UNION ALL ".join(
    f"SELECT doenca, codigo_municipio, ano, tipo_municipio, '{m}' AS medida, {m} AS valor FROM silver_anual"
    for m in spec.SILVER_MEASURES)

AGE_PROFILE_BY_DISEASE_SQL = LAYERS_SQL + f"""
SELECT a.doenca, a.faixa, a.casos, CASE WHEN t.total <> 0 THEN a.casos / t.total END AS parcela
FROM ({_unpivot_sums(_AGE, 'faixa')}) a
JOIN (SELECT doenca, sum({' + '.join(_AGE)}) AS total FROM res_anual GROUP BY doenca) t ON a.doenca = t.doenca
"""

SEX_DISTRIBUTION_BY_DISEASE_SQL = LAYERS_SQL + """
SELECT doenca, ano, m AS masculino, f AS feminino, CASE WHEN f <> 0 THEN m / f END AS razao
FROM (SELECT doenca, ano, CAST(sum(sexo_masculino) AS BIGINT) AS m, CAST(sum(sexo_feminino) AS BIGINT) AS f
      FROM res_anual GROUP BY doenca, ano)
"""

RACE_DISTRIBUTION_BY_DISEASE_SQL = LAYERS_SQL + _unpivot_sums(_RACE, "raca")

CASE_FATALITY_BY_DISEASE_YEAR_SQL = LAYERS_SQL + """
SELECT doenca, ano, c AS casos, o AS obitos, CASE WHEN c > 0 THEN o / c END AS letalidade
FROM (SELECT doenca, ano, CAST(sum(casos_ano) AS BIGINT) AS c, CAST(sum(evolucao_obito_agravo) AS BIGINT) AS o
      FROM res_anual GROUP BY doenca, ano)
"""

URBAN_RURAL_SHARE_BY_UF_SQL = LAYERS_SQL + f"""
SELECT doenca, uf, u AS urbana, r AS rural, CASE WHEN u + r <> 0 THEN u / (u + r) END AS parcela_urbana
FROM (SELECT x.doenca, g.uf, CAST(sum(x.zona_urbana) AS BIGINT) AS u, CAST(sum(x.zona_rural) AS BIGINT) AS r
      FROM res_anual x {_GEO} GROUP BY x.doenca, g.uf)
"""

BREAKDOWN_SUM_CHECK_SQL = LAYERS_SQL + f"""
SELECT doenca, count(*) AS linhas,
       count(*) FILTER (WHERE sexo_masculino + sexo_feminino > casos_ano) AS sexo_excede,
       count(*) FILTER (WHERE {' + '.join(_AGE)} > casos_ano) AS idade_excede
FROM silver_anual GROUP BY doenca
"""

GEO_ENRICH_SILVER_SQL = LAYERS_SQL + f"""
SELECT x.codigo_municipio, x.nome_municipio, x.ano, x.tipo_municipio, x.casos_ano, x.doenca, g.uf, g.regiao
FROM silver_anual x {_GEO}
"""

DISEASE_TOTAL_SQL = LAYERS_SQL + """
SELECT 'dengue' AS doenca, CAST(sum(casos_ano) AS BIGINT) AS total_casos FROM res_anual WHERE doenca = 'dengue'
"""

MONITORED_DISEASE_COUNT_SQL = LAYERS_SQL + "SELECT count(DISTINCT doenca) AS doencas FROM gold_kpi"

FILTER_OPTIONS_SQL = LAYERS_SQL + f"""
SELECT DISTINCT filtro, valor FROM (
  SELECT 'doenca' AS filtro, x.doenca AS valor FROM gold_mun_ano x
  UNION ALL SELECT 'ano', x.ano FROM gold_mun_ano x
  UNION ALL SELECT 'regiao', g.regiao FROM gold_mun_ano x {_GEO}
  UNION ALL SELECT 'uf', g.uf FROM gold_mun_ano x {_GEO}) WHERE valor IS NOT NULL
"""

SLICE_CASES_SQL = LAYERS_SQL + f"""
SELECT x.*, g.uf, g.regiao FROM gold_mun_ano x {_GEO} WHERE x.doenca = 'dengue'
"""


def _top_sql(k: int, with_geo: bool) -> str:
    geo_cols = "g.uf, g.regiao, " if with_geo else ""
    geo_join = _GEO.replace("x.codigo_municipio", "t.codigo_municipio") if with_geo else ""
    return LAYERS_SQL + f"""
SELECT CAST(rank AS INTEGER) AS rank, t.codigo_municipio, t.nome_municipio, {geo_cols}t.total_casos
FROM (SELECT codigo_municipio, nome_municipio, total_casos,
             row_number() OVER (ORDER BY total_casos DESC, codigo_municipio ASC, nome_municipio ASC NULLS LAST) AS rank
      FROM (SELECT codigo_municipio, nome_municipio, CAST(sum(total_casos) AS BIGINT) AS total_casos
            FROM gold_mun WHERE doenca = 'dengue' GROUP BY 1, 2)) t {geo_join}
WHERE rank <= {k}
"""


TOP10_MUNICIPALITIES_SQL = _top_sql(10, False)
TOP50_MUNICIPALITY_TABLE_SQL = _top_sql(50, True)

CASES_BY_UF_YEAR_SQL = LAYERS_SQL + f"""
SELECT x.doenca, g.uf, x.ano, CAST(sum(x.casos_ano) AS BIGINT) AS casos FROM gold_mun_ano x {_GEO} GROUP BY 1, 2, 3
"""

CASES_BY_REGION_YEAR_SQL = LAYERS_SQL + f"""
SELECT x.doenca, g.regiao, x.ano, CAST(sum(x.casos_ano) AS BIGINT) AS casos FROM gold_mun_ano x {_GEO} GROUP BY 1, 2, 3
"""

CASES_BY_UF_DISEASE_SQL = LAYERS_SQL + f"""
SELECT x.doenca, g.uf, g.regiao, CAST(sum(x.total_casos) AS BIGINT) AS total_casos,
       count(DISTINCT x.codigo_municipio) FILTER (WHERE x.total_casos > 0) AS municipios
FROM gold_mun x {_GEO} GROUP BY 1, 2, 3
"""

MONTHLY_CASES_BY_UF_SQL = LAYERS_SQL + f"""
SELECT x.doenca, g.uf, x.ano, x.mes, CAST(sum(x.casos_mes) AS BIGINT) AS casos FROM gold_mensal x {_GEO}
GROUP BY 1, 2, 3, 4
"""

_PER_CODE = "(SELECT doenca, codigo_municipio, CAST(sum(total_casos) AS BIGINT) AS total_casos FROM gold_mun GROUP BY 1, 2)"

MUNICIPALITY_SHARE_OF_NATIONAL_SQL = LAYERS_SQL + f"""
SELECT doenca, codigo_municipio, total_casos,
       CASE WHEN sum(total_casos) OVER (PARTITION BY doenca) <> 0
            THEN total_casos / sum(total_casos) OVER (PARTITION BY doenca) END AS parcela
FROM {_PER_CODE}
"""

TOP_MUNICIPALITIES_PER_UF_SQL = LAYERS_SQL + f"""
SELECT doenca, uf, CAST(rank AS INTEGER) AS rank, codigo_municipio, total_casos FROM (
  SELECT x.doenca, g.uf, x.codigo_municipio, x.total_casos,
         row_number() OVER (PARTITION BY x.doenca, g.uf ORDER BY x.total_casos DESC, x.codigo_municipio) AS rank
  FROM {_PER_CODE} x {_GEO} WHERE g.uf IS NOT NULL) WHERE rank <= 5
"""

DENGUE_SERIES_COMBINED_SQL = LAYERS_SQL + """
SELECT codigo_municipio, ano, antigo, atual, antigo + atual AS total FROM (
  SELECT codigo_municipio, ano,
         CAST(coalesce(sum(casos_ano) FILTER (WHERE doenca = 'dengue_antigo'), 0) AS BIGINT) AS antigo,
         CAST(coalesce(sum(casos_ano) FILTER (WHERE doenca = 'dengue'), 0) AS BIGINT) AS atual
  FROM gold_mun_ano WHERE doenca IN ('dengue_antigo', 'dengue') GROUP BY 1, 2)
"""

ANNUAL_MONTHLY_RECONCILIATION_SQL = LAYERS_SQL + """
SELECT coalesce(a.doenca, m.doenca) AS doenca, coalesce(a.codigo_municipio, m.codigo_municipio) AS codigo_municipio,
       coalesce(a.ano, m.ano) AS ano, a.v AS anual, m.v AS mensal, coalesce(a.v, 0) - coalesce(m.v, 0) AS diferenca
FROM (SELECT doenca, codigo_municipio, ano, CAST(sum(casos_ano) AS BIGINT) AS v FROM gold_mun_ano GROUP BY 1, 2, 3) a
FULL OUTER JOIN (SELECT doenca, codigo_municipio, ano, CAST(sum(casos_mes) AS BIGINT) AS v FROM gold_mensal GROUP BY 1, 2, 3) m
  ON a.doenca = m.doenca AND a.codigo_municipio = m.codigo_municipio AND a.ano = m.ano
WHERE coalesce(a.v, 0) <> coalesce(m.v, 0)
"""

MUNICIPALITIES_WITHOUT_CASES_SQL = LAYERS_SQL + f"""
SELECT s.doenca, c.codigo_municipio
FROM diseases s, (SELECT DISTINCT codigo_municipio FROM dim WHERE codigo_municipio IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM {_PER_CODE} p WHERE p.doenca = s.doenca AND p.codigo_municipio = c.codigo_municipio
                  AND p.total_casos > 0)
"""

GOLD_TOTALS_CONSISTENCY_SQL = LAYERS_SQL + """
SELECT k.doenca, k.total_casos AS kpi, a.s AS por_ano, m.s AS por_municipio,
       coalesce(k.total_casos = a.s AND a.s = m.s, false)
       OR (k.total_casos IS NULL AND a.s IS NULL AND m.s IS NULL) AS iguais
FROM gold_kpi k
LEFT JOIN (SELECT doenca, CAST(sum(casos_ano) AS BIGINT) AS s FROM gold_mun_ano GROUP BY 1) a ON k.doenca = a.doenca
LEFT JOIN (SELECT doenca, CAST(sum(total_casos) AS BIGINT) AS s FROM gold_mun GROUP BY 1) m ON k.doenca = m.doenca
"""

_YEARLY = ("(SELECT doenca, codigo_municipio, ano, CAST(sum(casos_ano) AS BIGINT) AS casos FROM gold_mun_ano "
           "WHERE regexp_full_match(coalesce(ano, ''), '[0-9]{4}') GROUP BY 1, 2, 3)")

CUMULATIVE_CASES_BY_YEAR_SQL = LAYERS_SQL + """
SELECT doenca, ano, casos,
       CAST(sum(casos) OVER (PARTITION BY doenca ORDER BY CAST(ano AS INTEGER)
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS acumulado
FROM (SELECT doenca, ano, CAST(sum(casos_ano) AS BIGINT) AS casos FROM gold_mun_ano
      WHERE regexp_full_match(coalesce(ano, ''), '[0-9]{4}') GROUP BY 1, 2)
"""

YEAR_OVER_YEAR_CHANGE_SQL = LAYERS_SQL + f"""
SELECT y.doenca, y.codigo_municipio, y.ano, y.casos, p.casos AS casos_anterior, y.casos - p.casos AS variacao
FROM {_YEARLY} y LEFT JOIN {_YEARLY} p
  ON p.doenca = y.doenca AND p.codigo_municipio = y.codigo_municipio AND CAST(p.ano AS INTEGER) = CAST(y.ano AS INTEGER) - 1
"""

FIRST_LAST_YEAR_WITH_CASES_SQL = LAYERS_SQL + f"""
SELECT doenca, codigo_municipio, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano, count(*) AS anos
FROM {_YEARLY} WHERE casos > 0 GROUP BY 1, 2
"""

_MONTHLY_POINTS = (f"(SELECT doenca, codigo_municipio, ano, mes, CAST(sum(casos_mes) AS BIGINT) AS casos_mes, "
                   f"CAST(ano AS INTEGER) * 12 + CAST(mes AS INTEGER) - 1 AS idx FROM gold_mensal "
                   f"WHERE {_VALID_MONTH} GROUP BY 1, 2, 3, 4)")

ROLLING_12_MONTH_CASES_SQL = LAYERS_SQL + f"""
SELECT a.doenca, a.codigo_municipio, a.ano, a.mes, a.casos_mes,
       CAST((SELECT sum(b.casos_mes) FROM {_MONTHLY_POINTS} b WHERE b.doenca = a.doenca
             AND b.codigo_municipio = a.codigo_municipio AND b.idx BETWEEN a.idx - 11 AND a.idx) AS BIGINT) AS casos_12m
FROM {_MONTHLY_POINTS} a
"""

MONTHLY_SERIES_GAP_FILL_SQL = LAYERS_SQL + f"""
SELECT s.doenca, s.codigo_municipio, lpad(CAST(s.idx // 12 AS VARCHAR), 4, '0') AS ano,
       lpad(CAST(s.idx % 12 + 1 AS VARCHAR), 2, '0') AS mes, coalesce(p.casos_mes, 0) AS casos_mes
FROM (SELECT doenca, codigo_municipio, unnest(range(min(idx), max(idx) + 1)) AS idx FROM {_MONTHLY_POINTS} GROUP BY 1, 2) s
LEFT JOIN {_MONTHLY_POINTS} p ON p.doenca = s.doenca AND p.codigo_municipio = s.codigo_municipio AND p.idx = s.idx
"""

MONTHLY_SEASONALITY_BY_DISEASE_SQL = LAYERS_SQL + f"""
SELECT doenca, mes, casos, CASE WHEN sum(casos) OVER (PARTITION BY doenca) <> 0
                               THEN casos / sum(casos) OVER (PARTITION BY doenca) END AS parcela
FROM (SELECT doenca, mes, CAST(sum(casos_mes) AS BIGINT) AS casos FROM gold_mensal WHERE {_VALID_MONTH} GROUP BY 1, 2)
"""

ENDEMIC_CHANNEL_ALERTS_SQL = LAYERS_SQL + f"""
, pts AS (SELECT x.doenca, g.uf, CAST(x.ano AS INTEGER) AS y, CAST(x.mes AS INTEGER) AS m, sum(x.casos_mes) AS c
          FROM gold_mensal x {_GEO} WHERE g.uf IS NOT NULL AND {_VALID_MONTH.replace('ano', 'x.ano').replace('mes', 'x.mes')}
          GROUP BY 1, 2, 3, 4),
pairs AS (SELECT DISTINCT doenca, uf FROM pts),
grid AS (SELECT p.doenca, p.uf, y.y, m.m FROM pairs p, (SELECT unnest(range(2012, 2026)) AS y) y,
                                               (SELECT unnest(range(1, 13)) AS m) m),
hist AS (SELECT gr.doenca, gr.uf, gr.y, gr.m, h.k, coalesce(p.c, 0) AS c
         FROM grid gr, (SELECT unnest(range(1, 6)) AS k) h
         LEFT JOIN pts p ON p.doenca = gr.doenca AND p.uf = gr.uf AND p.m = gr.m AND p.y = gr.y - h.k),
stats AS (SELECT doenca, uf, y, m, avg(c) AS media, avg(c) + 2 * stddev_samp(c) AS limite FROM hist GROUP BY 1, 2, 3, 4)
SELECT s.doenca, s.uf, CAST(s.y AS VARCHAR) AS ano, lpad(CAST(s.m AS VARCHAR), 2, '0') AS mes,
       CAST(coalesce(p.c, 0) AS BIGINT) AS casos, s.media, s.limite
FROM stats s LEFT JOIN pts p ON p.doenca = s.doenca AND p.uf = s.uf AND p.y = s.y AND p.m = s.m
WHERE coalesce(p.c, 0) > s.limite
"""

_SIX_DIGITS = "regexp_full_match(coalesce({c}, ''), '[0-9]{{6}}')"
_YEAR_OK = "(regexp_full_match(coalesce(ano, ''), '[0-9]{4}') AND ano BETWEEN '2007' AND '2025')"
_MONTH_OK = "regexp_full_match(coalesce(mes, ''), '0[1-9]|1[0-2]')"


def _quality_sql(table: str, measure: str, monthly: bool) -> str:
    mes = f"count(*) FILTER (WHERE NOT {_MONTH_OK})" if monthly else "CAST(NULL AS BIGINT)"
    return f"""SELECT '{table}' AS tabela, doenca, count(*) AS linhas,
       count(*) FILTER (WHERE NOT {_YEAR_OK}) AS ano_fora,
       count(*) FILTER (WHERE codigo_municipio IS NULL) AS codigo_nulo,
       count(*) FILTER (WHERE codigo_municipio IS NOT NULL AND NOT {_SIX_DIGITS.format(c='codigo_municipio')}) AS codigo_sujo,
       {mes} AS mes_invalido,
       count(*) FILTER (WHERE {measure} IS NULL OR isnan({measure})) AS casos_nulos,
       count(*) FILTER (WHERE {measure} < 0) AS casos_negativos,
       count(*) FILTER (WHERE isfinite({measure}) AND {measure} <> trunc({measure})) AS casos_fracionarios
FROM {table} GROUP BY doenca"""


SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _quality_sql(spec.MONTHLY_SOURCE, "casos_mes", True),
    _quality_sql(spec.ANNUAL_FULL_SOURCE, "casos_ano", False),
    _quality_sql(spec.ANNUAL_BASIC_SOURCE, "casos_ano", False)])

UNMATCHED_MUNICIPALITY_CODES_SQL = LAYERS_SQL + """
SELECT grao, doenca, codigo_municipio, count(*) AS linhas, CAST(sum(casos) AS BIGINT) AS casos FROM (
  SELECT 'anual' AS grao, doenca, codigo_municipio, casos_ano AS casos FROM b_anual
  UNION ALL SELECT 'mensal', doenca, codigo_municipio, casos_mes FROM b_mensal) f
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.codigo_municipio = f.codigo_municipio)
GROUP BY 1, 2, 3
"""

DUPLICATE_DIMENSION_CODES_SQL = LAYERS_SQL + """
SELECT codigo_municipio, count(*) AS vezes, count(DISTINCT nome_municipio) AS nomes
FROM dim WHERE codigo_municipio IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

MONTHLY_EXACT_DUPLICATES_SQL = """
SELECT doenca, codigo_municipio, ano, mes, tipo_municipio, casos_mes, id_lote, count(*) AS copias
FROM notif_mensal GROUP BY ALL HAVING count(*) >= 2
"""

BATCH_ROW_COUNTS_SQL = """
SELECT l.id_lote, l.doenca, l.grao, l.carregado_em, coalesce(f.n, 0) AS linhas, coalesce(f.c, 0.0) AS casos
FROM lote_carga l LEFT JOIN (
  SELECT id_lote, grao, count(*) AS n, sum(CASE WHEN c IS NULL OR isnan(c) THEN 0 ELSE c END) AS c FROM (
    SELECT id_lote, 'mensal' AS grao, casos_mes AS c FROM notif_mensal
    UNION ALL SELECT id_lote, 'anual', casos_ano FROM notif_anual_completo
    UNION ALL SELECT id_lote, 'anual', casos_ano FROM notif_anual_basico) GROUP BY 1, 2) f
ON l.id_lote = f.id_lote AND l.grao = f.grao
"""

LATE_ROWS_BY_BATCH_SQL = """
SELECT l.id_lote, l.doenca, l.carregado_em, count(m.id_lote) AS linhas,
       count(m.id_lote) FILTER (WHERE regexp_full_match(coalesce(m.ano, ''), '[0-9]{4}')
                                 AND TRY_CAST(m.ano AS INTEGER) <= year(l.carregado_em AT TIME ZONE 'UTC') - 2) AS atrasadas
FROM lote_carga l LEFT JOIN notif_mensal m ON m.id_lote = l.id_lote
WHERE l.grao = 'mensal' GROUP BY 1, 2, 3
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT {_YEAR_OK} THEN 'ano'
    WHEN NOT {_MONTH_OK} THEN 'mes'
    WHEN NOT {_SIX_DIGITS.format(c=_strip_sql('codigo_municipio'))} THEN 'codigo'
    WHEN tipo_municipio IS NULL THEN 'tipo'
    WHEN casos_mes IS NULL OR isnan(casos_mes) OR casos_mes < 0 OR NOT isfinite(casos_mes)
         OR casos_mes <> trunc(casos_mes) THEN 'casos' END AS motivo
  FROM notif_mensal) WHERE motivo IS NOT NULL
"""

MERGE_LATEST_BATCH_PER_KEY_SQL = LAYERS_SQL + """
SELECT doenca, codigo_municipio, ano, mes, tipo_municipio, CAST(sum(casos_mes) AS BIGINT) AS casos_mes, id_lote
FROM (SELECT *, max(id_lote) OVER (PARTITION BY doenca, codigo_municipio, ano, mes, tipo_municipio) AS winner
      FROM b_mensal) WHERE id_lote = winner GROUP BY doenca, codigo_municipio, ano, mes, tipo_municipio, id_lote
"""

_BRONZE_COUNTS = (
    "(SELECT 'municipio' AS tabela, count(*) AS linhas FROM municipio "
    "UNION ALL SELECT s.doenca || '_anual', count(b.doenca) FROM diseases s LEFT JOIN b_anual b ON b.doenca = s.doenca "
    "GROUP BY s.doenca "
    "UNION ALL SELECT s.doenca || '_mensal', count(b.doenca) FROM diseases s LEFT JOIN b_mensal b ON b.doenca = s.doenca "
    "GROUP BY s.doenca)")
_SILVER_COUNTS = (
    "(SELECT s.doenca || '_anual' AS tabela, count(b.doenca) AS linhas FROM diseases s "
    "LEFT JOIN silver_anual b ON b.doenca = s.doenca GROUP BY s.doenca "
    "UNION ALL SELECT s.doenca || '_mensal', count(b.doenca) FROM diseases s "
    "LEFT JOIN silver_mensal b ON b.doenca = s.doenca GROUP BY s.doenca)")
_GOLD_COUNTS = (
    "(SELECT 'kpi_total_por_doenca' AS tabela, count(*) AS linhas FROM gold_kpi "
    "UNION ALL SELECT 'casos_por_municipio_ano', count(*) FROM gold_mun_ano "
    "UNION ALL SELECT 'casos_mensais', count(*) FROM gold_mensal "
    "UNION ALL SELECT 'casos_por_municipio', count(*) FROM gold_mun)")

BRONZE_FULL_LOAD_SQL = LAYERS_SQL + f"SELECT tabela, linhas FROM {_BRONZE_COUNTS}"
BRONZE_STATUS_REPORT_SQL = LAYERS_SQL + f"SELECT tabela, 'OK' AS status, linhas FROM {_BRONZE_COUNTS}"
BRONZE_RESUME_LOAD_SQL = LAYERS_SQL + f"""
SELECT tabela, 'carregada' AS acao, linhas
FROM {_BRONZE_COUNTS} WHERE tabela <> 'municipio'
"""
SILVER_REFRESH_SQL = LAYERS_SQL + f"SELECT tabela, 'ok' AS status, linhas FROM {_SILVER_COUNTS}"
GOLD_REFRESH_SQL = LAYERS_SQL + f"SELECT tabela, 'ok' AS status, linhas FROM {_GOLD_COUNTS}"
REFRESH_ALL_LAYERS_SQL = LAYERS_SQL + f"""
SELECT 'bronze' AS camada, tabela, 'ok' AS status, linhas FROM {_BRONZE_COUNTS}
UNION ALL SELECT 'silver', tabela, 'ok', linhas FROM {_SILVER_COUNTS}
UNION ALL SELECT 'gold', tabela, 'ok', linhas FROM {_GOLD_COUNTS}
"""
REFRESH_SILVER_GOLD_SQL = LAYERS_SQL + f"""
SELECT 'silver' AS camada, tabela, 'ok' AS status, linhas FROM {_SILVER_COUNTS}
UNION ALL SELECT 'gold', tabela, 'ok', linhas FROM {_GOLD_COUNTS}
"""
LAKE_TABLE_ROW_COUNTS_SQL = LAYERS_SQL + f"""
SELECT 'bronze' AS camada, tabela, linhas FROM {_BRONZE_COUNTS}
UNION ALL SELECT 'silver', tabela, linhas FROM {_SILVER_COUNTS}
UNION ALL SELECT 'gold', tabela, linhas FROM {_GOLD_COUNTS}
"""
SILVER_ANNUAL_STRICT_SQL = LAYERS_SQL + (
    "SELECT * FROM silver_anual WHERE doenca IN (" +
    ", ".join(f"'{d}'" for d in spec.DISEASES if spec.ANNUAL_SOURCE_OF[d] == spec.ANNUAL_FULL_SOURCE) + ")")

UFS_FOR_REGION_SQL = LAYERS_SQL + f"""
SELECT DISTINCT g.regiao, g.uf FROM gold_mun_ano x {_GEO} WHERE g.uf IS NOT NULL
"""

TOP_MUNICIPALITIES_BY_REGION_SQL = LAYERS_SQL + f"""
SELECT doenca, regiao, CAST(rank AS INTEGER) AS rank, codigo_municipio, total_casos FROM (
  SELECT x.doenca, g.regiao, x.codigo_municipio, x.total_casos,
         row_number() OVER (PARTITION BY x.doenca, g.regiao ORDER BY x.total_casos DESC, x.codigo_municipio) AS rank
  FROM {_PER_CODE} x {_GEO} WHERE g.regiao IS NOT NULL) WHERE rank <= 5
"""


def _delay_quantiles_sql(key_expr: str, key: str) -> str:
    """Exact lower quantiles of the reporting delay per ``key``: the smallest delay whose
    1-based rank reaches ceil(p x rows)."""
    return f"""
WITH d AS (
  SELECT {key_expr} AS {key},
         date_diff('day', CAST(make_date(CAST(m.ano AS INTEGER), CAST(m.mes AS INTEGER), 1) + INTERVAL 1 MONTH AS DATE),
                   CAST(l.carregado_em AT TIME ZONE 'UTC' AS DATE)) AS delay
  FROM notif_mensal m JOIN lote_carga l ON m.id_lote = l.id_lote
  WHERE {_VALID_MONTH.replace('ano', 'm.ano').replace('mes', 'm.mes')}),
r AS (SELECT {key}, delay, row_number() OVER (PARTITION BY {key} ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY {key}) AS n FROM d)
SELECT {key},
       CAST(min(delay) FILTER (WHERE rn >= greatest(ceil(n * 0.5), 1)) AS BIGINT) AS mediana_dias,
       CAST(min(delay) FILTER (WHERE rn >= greatest(ceil(n * 0.9), 1)) AS BIGINT) AS p90_dias
FROM r GROUP BY {key}
"""


REPORTING_DELAY_QUANTILES_SQL = _delay_quantiles_sql("m.doenca", "doenca")
REPORTING_DELAY_BY_CHANNEL_SQL = _delay_quantiles_sql("l.origem", "origem")

_MEASURE_NAMES = " UNION ALL ".join(f"SELECT '{src}' AS coluna" for src, _ in spec.BREAKDOWN_MEASURES)


def _schema_audit_sql(table: str) -> str:
    return f"""SELECT d.doenca, m.coluna
FROM (SELECT DISTINCT doenca FROM {table}) d, ({_MEASURE_NAMES}) m
WHERE m.coluna NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = '{table}')"""


SOURCE_SCHEMA_AUDIT_SQL = " UNION ALL ".join(_schema_audit_sql(t) for t in spec.ANNUAL_SOURCES)


def _single_source_sql(disease: str, grain: str) -> str:
    text = {k: f"coalesce(CAST({k} AS VARCHAR), '0')" for k in spec.KEYS["mensal"]}
    text[spec.CODE] = _strip_sql(text[spec.CODE])
    if grain == "anual" or disease == "toxo_congenita":
        text[spec.MONTH] = "CAST(NULL AS VARCHAR)"
    if (disease, grain) == ("colera", "mensal"):
        text[spec.KIND] = "CAST(NULL AS VARCHAR)"
    first, last = (spec.FIRST_YEAR, spec.LAST_YEAR) if disease == "malaria" else (f"'{spec.FIRST_YEAR}'", f"'{spec.LAST_YEAR}'")
    return (f"SELECT '{disease}' AS doenca, '{grain}' AS grao, {', '.join(f'{x} AS {k}' for k, x in text.items())}, "
            f"{_measure_sql(spec.CASES[grain])} AS casos FROM fonte_{disease}_{grain} WHERE ano BETWEEN {first} AND {last}")


BRONZE_SOURCE_TABLES_LOAD_SQL = " UNION ALL ".join(
    _single_source_sql(d, g) for d in spec.SINGLE_SOURCE_DISEASES for g in spec.GRAINS)

SILVER_MONTHLY_STRICT_SQL = LAYERS_SQL + f"""
SELECT substring(b.codigo_municipio, 1, 10) AS codigo_municipio, d.nome_municipio, substring(b.ano, 1, 4) AS ano,
       substring(b.mes, 1, 2) AS mes, b.tipo_municipio, b.casos AS casos_mes, b.doenca
FROM ({_single_source_sql('dengue', 'mensal')} UNION ALL {_single_source_sql('malaria', 'mensal')}) b
LEFT JOIN dim d ON b.codigo_municipio = d.codigo_municipio
"""

INCIDENCE_BY_UF_YEAR_SQL = LAYERS_SQL + f"""
, casos_uf AS ({CASES_BY_UF_YEAR_SQL}),
maior AS (SELECT {_strip_sql('codigo_municipio')} AS codigo, ano, max(populacao) AS populacao
          FROM populacao WHERE populacao IS NOT NULL GROUP BY 1, 2),
estados AS (SELECT g.uf, m.ano, CAST(sum(m.populacao) AS BIGINT) AS populacao
            FROM maior m JOIN geo g ON substring(m.codigo, 1, 2) = g.codigo_uf GROUP BY 1, 2)
SELECT c.doenca, c.uf, c.ano, c.casos, e.populacao,
       CASE WHEN e.populacao > 0 THEN c.casos * 100000 / e.populacao END AS incidencia
FROM casos_uf c LEFT JOIN estados e ON e.uf = c.uf AND e.ano = c.ano WHERE c.uf IS NOT NULL
"""

OUTBREAK_EPISODES_SQL = f"""
WITH alertas AS ({ENDEMIC_CHANNEL_ALERTS_SQL}),
meses AS (SELECT *, CAST(ano AS INTEGER) * 12 + CAST(mes AS INTEGER) AS i, ano || '-' || mes AS quando FROM alertas),
inicios AS (SELECT m.* FROM meses m WHERE NOT EXISTS (
              SELECT 1 FROM meses a WHERE a.doenca = m.doenca AND a.uf = m.uf AND a.i = m.i - 1)),
membros AS (SELECT m.*, (SELECT max(s.i) FROM inicios s WHERE s.doenca = m.doenca AND s.uf = m.uf AND s.i <= m.i) AS surto FROM meses m)
SELECT doenca, uf, min(quando) AS inicio, max(quando) AS fim, CAST(count(*) AS INTEGER) AS meses,
       CAST(sum(casos) AS BIGINT) AS casos, sum(casos - media) AS excesso,
       first(quando ORDER BY casos DESC, quando) AS pico, max(casos) AS casos_pico
FROM membros GROUP BY doenca, uf, surto
"""

KPI_INFLATION_AUDIT_SQL = LAYERS_SQL + f"""
, linhas AS (SELECT doenca, sum(casos_ano) AS n FROM b_anual WHERE tipo_municipio = 'residencia' GROUP BY 1),
unicas AS (SELECT doenca, sum({_measure_sql('casos_ano')}) AS n
           FROM (SELECT DISTINCT * FROM notif_anual_completo UNION ALL BY NAME SELECT DISTINCT * FROM notif_anual_basico)
           WHERE tipo_municipio = 'residencia' AND ano BETWEEN '{spec.FIRST_YEAR}' AND '{spec.LAST_YEAR}' GROUP BY 1)
SELECT k.doenca, k.total_casos AS kpi, CAST(k.total_casos - l.n AS BIGINT) AS por_dimensao,
       CAST(l.n - u.n AS BIGINT) AS por_repeticao, CAST(u.n AS BIGINT) AS corrigido
FROM gold_kpi k LEFT JOIN linhas l ON l.doenca = k.doenca LEFT JOIN unicas u ON u.doenca = k.doenca
"""

VERIFIED_BATCH_LOAD_SQL = LAYERS_SQL + f"""
, entregas AS ({BATCH_ROW_COUNTS_SQL}),
lotes AS (SELECT e.id_lote, e.doenca, e.grao, d.linhas_declaradas AS declaradas, e.linhas AS entregues,
                 CASE WHEN d.linhas_declaradas IS NULL THEN 'sem_declaracao' WHEN e.linhas < d.linhas_declaradas THEN 'curto'
                      WHEN e.linhas > d.linhas_declaradas THEN 'excedente' ELSE 'completo' END AS situacao
          FROM entregas e LEFT JOIN lote_declarado d ON d.id_lote = e.id_lote),
no_bronze AS (SELECT id_lote, 'anual' AS grao, count(*) AS n FROM b_anual GROUP BY 1
              UNION ALL SELECT id_lote, 'mensal', count(*) FROM b_mensal GROUP BY 1)
SELECT l.*, CASE WHEN situacao = 'curto' THEN 0 ELSE coalesce(n, 0) END AS carregadas
FROM lotes l LEFT JOIN no_bronze b ON b.id_lote = l.id_lote AND b.grao = l.grao
"""

PUBLISHED_TOTALS_REVISIONS_SQL = LAYERS_SQL + """
, linhas AS (SELECT b.*, l.carregado_em >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS depois
             FROM b_anual b JOIN lote_carga l ON l.id_lote = b.id_lote WHERE b.tipo_municipio = 'residencia'),
totais AS (SELECT doenca, codigo_municipio, ano, CAST(sum(casos_ano) FILTER (WHERE NOT depois) AS BIGINT) AS publicado,
                  CAST(sum(casos_ano) AS BIGINT) AS atual, count(DISTINCT id_lote) FILTER (WHERE depois) AS lotes
           FROM linhas GROUP BY 1, 2, 3)
SELECT doenca, codigo_municipio, ano, publicado, atual, atual - coalesce(publicado, 0) AS diferenca, lotes
FROM totais WHERE atual <> coalesce(publicado, 0)
"""

NOWCAST_RECENT_MONTHS_SQL = LAYERS_SQL + f"""
, linhas AS (SELECT b.doenca, b.ano, b.mes, b.casos_mes AS casos, CAST(b.ano AS INTEGER) * 12 + CAST(b.mes AS INTEGER) AS m,
                    year(l.carregado_em AT TIME ZONE 'UTC') * 12 + month(l.carregado_em AT TIME ZONE 'UTC') AS carga
             FROM (SELECT * FROM b_mensal WHERE tipo_municipio = 'residencia' AND {_VALID_MONTH}) b
             JOIN lote_carga l ON l.id_lote = b.id_lote),
idades AS (SELECT *, (SELECT max(carga) FROM linhas) - m AS idade, greatest(carga - m, 0) AS atraso FROM linhas),
recentes AS (SELECT doenca, ano, mes, idade, CAST(sum(casos) AS BIGINT) AS observado
             FROM idades WHERE idade BETWEEN 0 AND 35 GROUP BY 1, 2, 3, 4),
partes AS (SELECT *, (SELECT sum(casos) FROM idades i WHERE i.doenca = r.doenca AND i.idade >= 36 AND i.atraso <= 35) AS final,
                  (SELECT sum(casos) FROM idades i WHERE i.doenca = r.doenca AND i.idade >= 36 AND i.atraso <= r.idade) AS ate
           FROM recentes r),
quotas AS (SELECT *, CASE WHEN final > 0 THEN coalesce(ate, 0) / final END AS completude FROM partes)
SELECT doenca, ano, mes, CAST(idade AS INTEGER) AS idade, observado, completude,
       CASE WHEN completude > 0 THEN observado / completude END AS estimado FROM quotas
"""

RANKINGS_FOR_EVERY_FILTER_SQL = LAYERS_SQL + f"""
SELECT doenca, ano, regiao, uf, CAST(rank AS INTEGER) AS rank, codigo_municipio, nome_municipio, total_casos FROM (
  SELECT *, row_number() OVER (PARTITION BY doenca, ano, regiao, uf
                               ORDER BY total_casos DESC, codigo_municipio, nome_municipio ASC NULLS LAST) AS rank
  FROM (SELECT x.doenca, x.ano, g.regiao, g.uf, x.codigo_municipio, x.nome_municipio, CAST(sum(x.casos_ano) AS BIGINT) AS total_casos
        FROM gold_mun_ano x {_GEO} GROUP BY x.codigo_municipio, x.nome_municipio, CUBE (x.doenca, x.ano, g.regiao, g.uf)
        HAVING (grouping(g.regiao) = 1 OR g.regiao IS NOT NULL) AND (grouping(g.uf) = 1 OR g.uf IS NOT NULL)))
WHERE rank <= 50
"""

MUNICIPALITY_CODE_SUGGESTIONS_SQL = f"""
WITH fora AS (SELECT codigo_municipio, CAST(sum(linhas) AS BIGINT) AS linhas FROM ({UNMATCHED_MUNICIPALITY_CODES_SQL}) GROUP BY 1),
conhecidos AS (SELECT DISTINCT codigo_municipio AS sugestao FROM ({BRONZE_MUNICIPALITY_LOAD_SQL}) WHERE codigo_municipio IS NOT NULL)
SELECT f.codigo_municipio, c.sugestao, f.linhas FROM fora f
LEFT JOIN conhecidos c ON abs(length(f.codigo_municipio) - length(c.sugestao)) <= 1 AND levenshtein(f.codigo_municipio, c.sugestao) = 1
"""

MUNICIPALITY_YEAR_HISTORY_SQL = LAYERS_SQL + """
, cargas AS (SELECT b.doenca, b.codigo_municipio, b.ano, l.carregado_em, sum(b.casos_ano) AS casos
             FROM b_anual b JOIN lote_carga l ON l.id_lote = b.id_lote WHERE b.tipo_municipio = 'residencia' GROUP BY 1, 2, 3, 4),
totais AS (SELECT *, CAST(sum(casos) OVER (PARTITION BY doenca, codigo_municipio, ano ORDER BY carregado_em) AS BIGINT) AS casos_ano FROM cargas),
mudancas AS (SELECT *, lag(casos_ano) OVER (PARTITION BY doenca, codigo_municipio, ano ORDER BY carregado_em) AS antes FROM totais)
SELECT doenca, codigo_municipio, ano, carregado_em AS valido_de,
       lead(carregado_em) OVER (PARTITION BY doenca, codigo_municipio, ano ORDER BY carregado_em) AS valido_ate, casos_ano
FROM mudancas WHERE antes IS DISTINCT FROM casos_ano
"""

REPAIRED_MONTHLY_LOAD_SQL = f"""
WITH chaves AS (
  SELECT *, regexp_replace({_strip_sql('codigo_municipio')}, '\\.0$', '') AS codigo, {_strip_sql('ano')} AS a,
         regexp_replace({_strip_sql('mes')}, '^([0-9])$', '0\\1') AS m, lower({_strip_sql('tipo_municipio')}) AS tipo
  FROM notif_mensal)
SELECT doenca, codigo AS codigo_municipio, a AS ano, m AS mes, tipo AS tipo_municipio, {_measure_sql('casos_mes')} AS casos_mes, id_lote,
       codigo IS DISTINCT FROM codigo_municipio OR a IS DISTINCT FROM ano OR m IS DISTINCT FROM mes OR tipo IS DISTINCT FROM tipo_municipio AS mendada
FROM chaves WHERE regexp_full_match(a, '[0-9]{{4}}') AND a BETWEEN '{spec.FIRST_YEAR}' AND '{spec.LAST_YEAR}'
  AND regexp_full_match(m, '0[1-9]|1[0-2]') AND regexp_full_match(codigo, '[0-9]{{6}}') AND tipo IS NOT NULL
"""

ROWS_WITH_BATCH_RECORDS_SQL = LAYERS_SQL + """
SELECT b.*, l.carregado_em, l.origem FROM b_mensal b LEFT JOIN lote_carga l ON l.id_lote = b.id_lote
"""

SMOOTHED_MUNICIPAL_INCIDENCE_SQL = LAYERS_SQL + f"""
, pessoas AS (SELECT {_strip_sql('codigo_municipio')} AS codigo_municipio, ano, max(populacao) AS n
              FROM populacao WHERE populacao > 0 AND codigo_municipio IS NOT NULL AND ano IS NOT NULL GROUP BY 1, 2),
casos AS (SELECT doenca, codigo_municipio, ano, sum(casos_ano) AS c FROM gold_mun_ano GROUP BY 1, 2, 3),
taxas AS (SELECT d.doenca, p.*, CAST(coalesce(c.c, 0) AS BIGINT) AS c FROM pessoas p CROSS JOIN diseases d LEFT JOIN casos c
          ON c.doenca = d.doenca AND c.codigo_municipio = p.codigo_municipio AND c.ano = p.ano),
pais AS (SELECT doenca, ano, sum(c) / sum(n) AS m, sum(n) AS total, count(*) AS k FROM taxas GROUP BY 1, 2),
dispersao AS (SELECT t.doenca, t.ano, any_value(p.m) AS m, sum(t.n * (t.c / t.n - p.m) ** 2) / any_value(p.total)
                     - any_value(p.m) * any_value(p.k) / any_value(p.total) AS a
              FROM taxas t JOIN pais p ON p.doenca = t.doenca AND p.ano = t.ano GROUP BY 1, 2)
SELECT t.doenca, t.codigo_municipio, t.ano, t.c AS casos, t.n AS populacao, 100000 * (t.c / t.n) AS incidencia,
       100000 * (d.m + CASE WHEN d.m > 0 AND d.a > 0 THEN d.a / (d.a + d.m / t.n) ELSE 0 END * (t.c / t.n - d.m)) AS suavizada
FROM taxas t JOIN dispersao d ON d.doenca = t.doenca AND d.ano = t.ano
"""

REFRESH_CHANGED_TABLES_SQL = f"""
WITH tardios AS (SELECT id_lote FROM lote_carga WHERE carregado_em >= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
novas AS (SELECT DISTINCT doenca || '_mensal' AS tabela FROM notif_mensal WHERE id_lote IN (FROM tardios)
          UNION SELECT DISTINCT doenca || '_anual' FROM (SELECT doenca, id_lote FROM notif_anual_completo
                                                         UNION ALL SELECT doenca, id_lote FROM notif_anual_basico) WHERE id_lote IN (FROM tardios))
SELECT camada, tabela, CASE WHEN tabela IN (FROM novas) OR camada = 'gold' AND EXISTS (
           SELECT 1 FROM novas n WHERE n.tabela LIKE CASE WHEN t.tabela = 'casos_mensais' THEN '%_mensal' ELSE '%_anual' END)
         THEN 'refeita' ELSE 'mantida' END AS acao, linhas
FROM ({REFRESH_ALL_LAYERS_SQL}) t
"""
