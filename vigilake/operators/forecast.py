"""Forecast of next year's monthly cases, with a test on a year that the model has not seen.

A year is forecast as a level times a monthly profile. Both are weighted means of the years
before it, in which recent years count more; how much more is chosen for each series by the
errors that the same rule would have made in earlier years.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.geo import uf_of
from vigilake.functions.text import is_calendar_month, is_four_digit_year

#: Weight of the newest year in the level and in the monthly profile; 1 means that no other counts.
LEVEL_WEIGHTS = (1.0, 0.7, 0.4, 0.2)
PROFILE_WEIGHTS = (0.5, 0.2, 0.05)
FORECAST_SCHEMA = "doenca string, uf string, ano string, mes string, previsto double, erro_teste double, erro_ano_anterior double"


def _recent_mean(rows: np.ndarray, weight: float) -> np.ndarray:
    """Mean of ``rows`` with weights that fall by the same factor from the last row back."""
    weights = (1 - weight) ** np.arange(len(rows))[::-1]
    return weights @ rows / weights.sum()


def forecast_year(years: np.ndarray, level_weight: float, profile_weight: float) -> np.ndarray:
    """Twelve months after ``years`` (one row of twelve months for each year)."""
    totals = years.sum(1)
    profile = _recent_mean(years, profile_weight)
    share = profile / profile.sum() if profile.sum() > 0 else np.full(12, 1 / 12)
    return _recent_mean(totals, level_weight) * share


def choose_weights(years: np.ndarray, first: int = 5) -> tuple[float, float]:
    """The weights whose forecasts of the years from ``first`` on have the least absolute error."""
    def error(weights: tuple[float, float]) -> float:
        return sum(np.abs(forecast_year(years[:y], *weights) - years[y]).sum() for y in range(min(first, len(years) - 1), len(years)))

    return min(product(LEVEL_WEIGHTS, PROFILE_WEIGHTS), key=error)


def forecast_series(years: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Next year's months, and the mean absolute errors for the last year of ``years``: that of
    the model fitted without it, and that of repeating the year before."""
    known, test = years[:-1], years[-1]
    tried = forecast_year(known, *choose_weights(known))
    return forecast_year(years, *choose_weights(years)), float(np.abs(tried - test).mean()), float(np.abs(known[-1] - test).mean())


def monthly_case_forecast(gold_monthly: DataFrame) -> DataFrame:
    """Cases expected in each month of the year after ``LAST_YEAR`` per disease and state.

    ``erro_teste`` is the mean monthly error of a forecast of ``LAST_YEAR`` made from the years
    before it; ``erro_ano_anterior`` is that of taking the same month of the previous year.
    Where the first is not smaller, the forecast has no worth. Months without reports count as
    zero, years and months that are no calendar dates and codes of no state are left out, and
    negative sums (corrections) count as zero. There is one series for each disease and state
    that reports, so a task's input does not grow with the number of rows.
    """
    first, last = int(spec.FIRST_YEAR), int(spec.LAST_YEAR)
    dated = gold_monthly.where(is_four_digit_year(F.col(spec.YEAR)) & is_calendar_month(F.col(spec.MONTH)))
    months = (dated.withColumn("uf", uf_of(F.col(spec.CODE))).where(F.col("uf").isNotNull())
              .groupBy(spec.DISEASE_COL, "uf", spec.YEAR, spec.MONTH).agg(F.sum("casos_mes").alias("casos")))

    def forecast(key: tuple[str, str], rows: pd.DataFrame) -> pd.DataFrame:
        years = np.zeros((last - first + 1, 12))
        years[rows[spec.YEAR].astype(int) - first, rows[spec.MONTH].astype(int) - 1] = rows["casos"].clip(lower=0)
        expected, error, naive = forecast_series(years)
        return pd.DataFrame({spec.DISEASE_COL: key[0], "uf": key[1], spec.YEAR: str(last + 1), spec.MONTH: [f"{m:02}" for m in range(1, 13)],
                             "previsto": expected, "erro_teste": error, "erro_ano_anterior": naive})

    return months.groupBy(spec.DISEASE_COL, "uf").applyInPandas(forecast, FORECAST_SCHEMA)
