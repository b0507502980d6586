"""Lasting changes in the level of a municipality's yearly cases."""

from __future__ import annotations

from collections.abc import Iterator
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.text import is_four_digit_year

#: Fewest years at one level.
SHORTEST = 3
SHIFT_SCHEMA = "doenca string, codigo_municipio string, ano string, media_antes double, media_depois double"


def best_cuts(series: list[int]) -> tuple[int, ...]:
    """Places where runs of at least three values begin, so that the squared deviations from the
    runs' means, plus a third of those from the mean of all for each cut, are least.

    Three cuts already cost what they can save at most, so no more than two are tried. Sums
    are multiplied by a common denominator: whole numbers compare exactly. On ties fewer cuts
    win, then earlier ones.
    """
    n, sums = len(series), [0]
    for value in series:
        sums.append(sums[-1] + value)
    scale = 3 * lcm(*range(1, n + 1))

    def fit(start: int, end: int) -> int:  # how much a run's own mean takes off its sum of squares
        return (sums[end] - sums[start]) ** 2 * (scale // (end - start))

    squares = sum(value * value for value in series) * scale
    penalty = (squares - fit(0, n)) // 3
    best = (squares - fit(0, n), 0, ())
    for first in range(SHORTEST, n - SHORTEST + 1):
        left = squares - fit(0, first) + penalty
        best = min(best, (left - fit(first, n), 1, (first,)))
        for second in range(first + SHORTEST, n - SHORTEST + 1):
            best = min(best, (left - fit(first, second) - fit(second, n) + penalty, 2, (first, second)))
    return best[2]


def case_level_shifts(gold_municipality_year: DataFrame) -> DataFrame:
    """The first year at each new level per disease and municipality, and the mean yearly cases
    of the runs before and after. Years without a row count as 0; years that are no four digits
    are left out. Series that keep their level give no row."""
    first, last = int(spec.FIRST_YEAR), int(spec.LAST_YEAR)
    years = [str(y) for y in range(first, last + 1)]
    rows = gold_municipality_year.where(is_four_digit_year(F.col(spec.YEAR)))
    sums = [F.coalesce(F.sum(F.when(F.col(spec.YEAR) == y, F.col("casos_ano"))), F.lit(0)).cast("long") for y in years]
    series = rows.groupBy(spec.DISEASE_COL, spec.CODE).agg(F.array(*sums).alias("casos"))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for disease, code, cases in zip(batch[spec.DISEASE_COL], batch[spec.CODE], batch["casos"]):
                cases = cases.tolist()
                edges = [0, *best_cuts(cases), len(cases)]
                means = [sum(cases[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
                found += [(disease, code, years[cut], *pair) for cut, pair in zip(edges[1:-1], zip(means, means[1:]))]
            yield pd.DataFrame(found, columns=[spec.DISEASE_COL, spec.CODE, spec.YEAR, "media_antes", "media_depois"])

    return series.mapInPandas(shifts, SHIFT_SCHEMA)
