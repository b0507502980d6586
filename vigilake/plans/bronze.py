"""Bronze jobs: load the dimension and the 22 disease tables, resume, audit.

The fact sources hold many diseases each; every load is a single pass over a source that
fans out into one bronze table per disease (``Lake.replace_fanout``), with row counts
observed during the write.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake import spec
from vigilake.functions.cleaning import bronze_rule, clean_dimension
from vigilake.sources import extracts
from vigilake.sources.lake import Lake, side_by_side

FACT_TABLES = tuple(spec.bronze_table_name(d, g) for d in spec.DISEASES for g in spec.GRAINS)
BRONZE_TABLES = (spec.BRONZE_DIMENSION_TABLE,) + FACT_TABLES


def load_municipalities(lake: Lake, raw_dimension: DataFrame) -> dict[str, int]:
    """Replace bronze ``municipio`` with the cleaned dimension (every source row kept)."""
    n = lake.replace(clean_dimension(raw_dimension), lake.bronze_path(spec.BRONZE_DIMENSION_TABLE))
    return {spec.BRONZE_DIMENSION_TABLE: n}


def load_annual(lake: Lake, annual_sources: dict[str, DataFrame], diseases=spec.DISEASES) -> dict[str, int]:
    """One bronze ``<doenca>_anual`` table per disease, one pass per annual source."""
    def load(source: str, raw: DataFrame) -> dict[str, int]:
        carried = [d for d in diseases if spec.ANNUAL_SOURCE_OF[d] == source]
        if not carried:
            return {}
        if len(carried) < len([d for d in spec.DISEASES if spec.ANNUAL_SOURCE_OF[d] == source]):
            raw = raw.where(F.col(spec.DISEASE_COL).isin(*carried))
        targets = {d: lake.bronze_path(spec.bronze_table_name(d, "anual")) for d in carried}
        counts = lake.replace_fanout(bronze_rule(raw, "anual"), spec.DISEASE_COL, targets)
        return {spec.bronze_table_name(d, "anual"): n for d, n in counts.items()}

    loaded = side_by_side(lake.spark, *(partial(load, *source) for source in annual_sources.items()))
    return {t: n for counts in loaded for t, n in counts.items()}


def load_monthly(lake: Lake, monthly_source: DataFrame, diseases=spec.DISEASES) -> dict[str, int]:
    """One bronze ``<doenca>_mensal`` table per disease, in one pass over the source."""
    raw = monthly_source
    if tuple(diseases) != spec.DISEASES:
        raw = raw.where(F.col(spec.DISEASE_COL).isin(*diseases))
    targets = {d: lake.bronze_path(spec.bronze_table_name(d, "mensal")) for d in diseases}
    counts = lake.replace_fanout(bronze_rule(raw, "mensal"), spec.DISEASE_COL, targets)
    return {spec.bronze_table_name(d, "mensal"): n for d, n in counts.items()}


def full_load(lake: Lake, spark: SparkSession, source_dir: str) -> dict[str, int]:
    """The whole bronze stage: dimension plus 22 fact tables; rows written per table."""
    loaded = side_by_side(
        spark, lambda: load_monthly(lake, extracts.monthly(spark, source_dir)),
        lambda: load_annual(lake, extracts.annual_sources(spark, source_dir)),
        lambda: load_municipalities(lake, extracts.dimension(spark, source_dir)))
    out = {t: n for counts in loaded for t, n in counts.items()}
    return {t: out[t] for t in BRONZE_TABLES}


def _is_loaded(lake: Lake, path: str) -> bool:
    """Committed and holding at least one row. Errors other than absence propagate."""
    return lake.is_committed(path) and not lake.read(path).isEmpty()


def resume_load(lake: Lake, spark: SparkSession, source_dir: str) -> list[tuple[str, str, int]]:
    """Reload only fact tables that are missing, uncommitted or empty; skip the rest.

    Returns (table, 'carregada' | 'ignorada', rows after the run) for the 22 fact tables.
    """
    pending = {g: [d for d in spec.DISEASES
                   if not _is_loaded(lake, lake.bronze_path(spec.bronze_table_name(d, g)))]
               for g in spec.GRAINS}
    written = {}
    if pending["anual"]:
        written.update(load_annual(lake, extracts.annual_sources(spark, source_dir), pending["anual"]))
    if pending["mensal"]:
        written.update(load_monthly(lake, extracts.monthly(spark, source_dir), pending["mensal"]))
    skipped = {t: lake.bronze_path(t) for t in FACT_TABLES if t not in written}
    counts = lake.count_tables(skipped)
    report = []
    for t in FACT_TABLES:
        if t in written:
            report.append((t, "carregada", written[t]))
        else:
            report.append((t, "ignorada", counts[t]))
    return report


def status_report(lake: Lake) -> list[tuple[str, str, int | None]]:
    """'OK' with its row count for each committed bronze table (empty is OK), else 'FALTA'."""
    present = {t: lake.bronze_path(t) for t in BRONZE_TABLES if lake.is_committed(lake.bronze_path(t))}
    counts = lake.count_tables(present)
    return [(t, "OK", counts[t]) if t in present else (t, "FALTA", None) for t in BRONZE_TABLES]


def read_bronze_facts(lake: Lake, grain: str, columns) -> DataFrame:
    """The 11 bronze tables of a grain read back as one frame with ``columns``."""
    schema = T.StructType([T.StructField(c, T.LongType() if c in (spec.CASES[grain], spec.BATCH)
                                         else T.StringType()) for c in columns])
    paths = [lake.bronze_path(spec.bronze_table_name(d, grain)) for d in spec.DISEASES]
    return lake.spark.read.schema(schema).parquet(*paths)
