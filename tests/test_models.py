"""Forecasts, level shifts, smoothed rates, code suggestions and mended keys on planted cases."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck
from vigilake import jobs, spec
from vigilake import jobs_sql as sql
from vigilake.operators import explore, forecast, quality, shifts
from vigilake.plans import derived
from vigilake.plans.incremental import load_mended, mend_keys, read_mended
from vigilake.sources.lake import Lake


def test_planted_season_is_forecast_and_the_test_year_is_unseen():
    season = np.array([9, 8, 6, 4, 2, 1, 1, 1, 2, 3, 5, 8.0])
    noise = np.random.default_rng(3).normal(1, 0.25, (19, 12)).clip(0.1)
    years = 100 * season * noise
    expected, error, naive = forecast.forecast_series(years)
    assert error < naive
    assert np.abs(expected - 100 * season).mean() < np.abs(years[-1] - 100 * season).mean()
    changed = years.copy()
    changed[-1] = 0
    # the forecast of the test year comes from the years before it: only its error changes
    known = forecast.forecast_year(years[:-1], *forecast.choose_weights(years[:-1]))
    assert error == pytest.approx(np.abs(known - years[-1]).mean())
    assert forecast.forecast_series(changed)[1] == pytest.approx(known.mean())


def test_forecast_follows_a_new_level():
    years = np.vstack([np.full((12, 12), 10.0), np.full((7, 12), 50.0)])
    assert forecast.forecast_series(years)[0] == pytest.approx(50, rel=0.05)


def test_forecast_has_twelve_months_for_each_reporting_state(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    found = jobs.monthly_case_forecast(spark, src)
    series = found.groupBy("doenca", "uf").agg(F.count_distinct("mes").alias("n"), F.min("previsto").alias("least"))
    reported = jobs.monthly_cases_by_uf(spark, src).where("uf is not null").select("doenca", "uf").distinct()
    assert series.where("n <> 12 or least < 0").isEmpty()
    assert series.select("doenca", "uf").exceptAll(reported).isEmpty()
    assert {r.ano for r in found.select("ano").distinct().collect()} == {"2026"}


def exhaustive_cuts(series):
    """All divisions into runs of three or more, compared as fractions."""
    def spread(values):
        return sum(v * v for v in values) - Fraction(sum(values)) ** 2 / len(values)

    def divisions(start):
        yield ()
        for cut in range(start + 3, len(series) - 2):
            for rest in divisions(cut):
                yield (cut, *rest)

    def cost(cuts):
        edges = [0, *cuts, len(series)]
        return sum(spread(series[a:b]) for a, b in zip(edges, edges[1:])) + len(cuts) * spread(series) / 3, len(cuts), cuts

    return min(divisions(0), key=cost)


def test_shifts_equal_an_exhaustive_search():
    r = random.Random(5)
    for _ in range(150):
        n = r.choice([6, 7, 12, 13])
        series = [r.choice([0, 0, 1, 2, 40, -3]) for _ in range(n)] if r.random() < 0.5 else [r.choice([1, 9])] * (n // 2) + [r.choice([1, 9])] * (n - n // 2)
        assert shifts.best_cuts(series) == exhaustive_cuts(series), series
        assert shifts.best_cuts([2 * v for v in series]) == shifts.best_cuts(series)


def test_planted_shift_is_found(spark):
    cases = {2007 + i: 10 if i < 8 else 90 for i in range(19) if i != 3}
    rows = [("dengue", "350001", "A", str(y), c) for y, c in cases.items()] + [("dengue", "350002", None, str(y), 7) for y in range(2007, 2026)]
    rows += [("dengue", "350001", "B", "201", 10 ** 6)]  # not a year
    gold = spark.createDataFrame(rows, "doenca string, codigo_municipio string, nome_municipio string, ano string, casos_ano long")
    assert [tuple(r) for r in shifts.case_level_shifts(gold).collect()] == [("dengue", "350001", "2015", 70 / 8, 90.0)]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_smoothed_rates_equal_direct_moments(spark, data_dir, sample):
    src = f"{data_dir}/{sample}"
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.smoothed_municipal_incidence(spark, src).collect()}
    wanted = {r[:3]: r[3:] for r in duck(src).sql(sql.SMOOTHED_MUNICIPAL_INCIDENCE_SQL).fetchall()}
    assert found.keys() == wanted.keys() and found
    assert all(found[k][:2] == wanted[k][:2] and all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(found[k][2:], wanted[k][2:])) for k in found)


def near(a, b):
    """Whether exactly one inserted, deleted or replaced character leads from a to b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_suggestions_equal_all_pairs_compared(spark):
    r = random.Random(11)
    known = {"".join(r.choices("12é", k=r.choice([3, 4, 5]))) for _ in range(60)} | {"1"}
    unknown = {"".join(r.choices("12é😀", k=r.choice([0, 2, 3, 4, 5]))) for _ in range(60)} - known
    facts = spark.createDataFrame([(c, n) for c in unknown for n in (1, 2)], "codigo_municipio string, linhas long")
    dimension = spark.createDataFrame([(c,) for c in known for _ in range(2)] + [(None,)], "codigo_municipio string")
    found = [tuple(row) for row in quality.municipality_code_suggestions(facts, dimension).collect()]
    pairs = [(u, k, 3) for u in unknown for k in known if near(u, k)]
    assert sorted(found, key=str) == sorted(pairs + [(u, None, 3) for u in unknown - {u for u, _, _ in pairs}], key=str)


@pytest.mark.parametrize("choice", [{}, {"doenca": "dengue"}, {"ano": "2015", "regiao": "Sul"}, {"doenca": "dengue", "ano": "2019", "uf": "SP"},
                                    {"doenca": "malaria", "regiao": "Norte", "uf": "AM"}])
def test_prepared_rankings_equal_the_table_with_those_filters(spark, data_dir, choice):
    gold = derived.gold_municipality_year(spark, f"{data_dir}/sf0.001")
    found = explore.rankings_for_every_filter(gold)
    for column in ("doenca", "ano", "regiao", "uf"):
        found = found.where(F.col(column).eqNullSafe(choice.get(column)))
    table = jobs.top50_municipality_table(spark, f"{data_dir}/sf0.001", **({"doenca": None} | choice))
    columns = ["rank", spec.CODE, spec.NAME, "total_casos"]
    assert found.select(columns).orderBy("rank").collect() == table.select(columns).orderBy("rank").collect()


def test_mending_loses_no_row_and_changes_mended_rows_no_more(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/notif_mensal.parquet")
    lake = Lake.fresh(spark)
    counts = load_mended(lake, raw, f"{lake.root}/good", f"{lake.root}/bad")
    assert sum(counts.values()) == raw.count() and min(counts.values()) > 0
    again = mend_keys(read_mended(lake, f"{lake.root}/good").drop("mendada"))
    assert again.where("mendada or not valida").isEmpty()
    bad = lake.read(f"{lake.root}/bad").select(*raw.columns)
    assert bad.exceptAll(raw).isEmpty()
