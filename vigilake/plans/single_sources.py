"""Loads from source tables that hold one disease and grain each.

Such tables carry no disease column and their columns differ: some lack a key, some store
keys as numbers, and names may be written in any case. Bronze takes each as it is; the strict
monthly silver build refuses a disease whose source lacks a key that silver needs.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.cleaning import bronze_rule
from vigilake.operators.silver import silver_monthly
from vigilake.sources.extracts import tag_disease
from vigilake.sources.lake import Lake

log = logging.getLogger(__name__)

MONTHLY_REQUIRED = (*spec.KEYS["mensal"], spec.CASES["mensal"])


def bronze_rows(raw: DataFrame, disease: str, grain: str) -> DataFrame:
    """A single-disease source under the bronze rule: every column kept, in lower case, and the
    disease added. Only the year and the cases are required; other absent keys stay absent."""
    named = tag_disease(raw.toDF(*(c.lower() for c in raw.columns)), disease)
    return bronze_rule(named, grain, required=(spec.YEAR, spec.CASES[grain]))


def load_source_table(lake: Lake, raw: DataFrame, disease: str, grain: str) -> int:
    """Replace a disease's bronze table of a grain with its own source; returns the rows written."""
    return lake.replace(bronze_rows(raw, disease, grain), lake.bronze_path(spec.bronze_table_name(disease, grain)))


def read_source_table(lake: Lake, disease: str, grain: str) -> DataFrame:
    """Keys and cases of such a bronze table, in the same columns for both grains; keys that its
    source lacks are NULL."""
    rows = lake.read(lake.bronze_path(spec.bronze_table_name(disease, grain)))
    keys = [(F.col(k) if k in rows.columns else F.lit(None).cast("string")).alias(k) for k in spec.KEYS["mensal"]]
    return rows.select(spec.DISEASE_COL, F.lit(grain).alias("grao"), *keys, F.col(spec.CASES[grain]).alias("casos"))


def silver_monthly_strict(lake: Lake, sources: dict[str, DataFrame], dimension: DataFrame) -> dict[str, tuple[str, ...]]:
    """Rebuild monthly silver of the diseases whose source has every required column.

    Returns the missing columns of each disease that failed; its previous silver rows stay.
    Any other failure is raised and leaves all silver rows as they were.
    """
    failed, whole = {}, {}
    for disease, raw in sources.items():
        present = {c.lower() for c in raw.columns}
        missing = tuple(c for c in MONTHLY_REQUIRED if c not in present)
        if missing:
            log.warning("monthly silver failed for %s: source lacks %s", disease, ", ".join(missing))
            failed[disease] = missing
        else:
            whole[disease] = bronze_rows(raw, disease, "mensal").select(*MONTHLY_REQUIRED, spec.DISEASE_COL)
    if whole:
        rows = silver_monthly(reduce(DataFrame.unionByName, whole.values()), dimension)
        lake.replace_partitions(rows, "mensal", list(whole))
    return failed
