"""State (UF) and region from a municipality code's two-digit state prefix.

The 27-state table is a constant, so the lookup is a literal map expression: no join,
no shuffle and no broadcast, evaluated inside the scan's codegen stage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake import spec


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(pairs)])


def uf_of(code: Column) -> Column:
    """UF of a municipality code; NULL for an unknown prefix."""
    states = _literal_map((c, uf) for c, uf, _ in spec.STATES)
    return F.try_element_at(states, F.substring(code, 1, 2))


def region_of_uf(uf: Column) -> Column:
    """Region of a UF; NULL for NULL."""
    regions = _literal_map((u, r) for _, u, r in spec.STATES)
    return F.try_element_at(regions, uf)


def with_geography(df: DataFrame, code: str = spec.CODE) -> DataFrame:
    """Append ``uf`` and ``regiao`` derived from ``code``."""
    uf = uf_of(F.col(code))
    return df.withColumn("uf", uf).withColumn("regiao", region_of_uf(F.col("uf")))
