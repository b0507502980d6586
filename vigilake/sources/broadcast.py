"""Broadcast joins behind a proven size bound."""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every executor. The municipality dimension has
# about 5,600 rows and does not grow with the facts.
MAX_BROADCAST_ROWS = 200_000

# Size decisions for file-backed frames, keyed by the plan's semantic hash and the exact
# input files. Spark names every written part file uniquely, so rewritten data gets a new
# key and is checked again.
_CHECKED: OrderedDict = OrderedDict()
_CHECKED_MAX = 256


def _cache_key(df: DataFrame, max_rows: int):
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return None
    return (df.semanticHash(), files, max_rows)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unhinted, so the join falls back to a shuffle join (with AQE skew handling).
    """
    key = _cache_key(df, max_rows)
    small = _CHECKED.get(key) if key is not None else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _CHECKED[key] = small
            if len(_CHECKED) > _CHECKED_MAX:
                _CHECKED.popitem(last=False)
    return F.broadcast(df) if small else df
