"""Refreshes that rebuild only what changed, published as versions of the whole lake.

Every refresh remembers a fingerprint of the source rows behind each bronze table. The next
one rebuilds the bronze tables whose fingerprint differs, the silver tables that read them
and the gold tables that sum those; all others keep their files. All tables change in one
step, when the new version is published.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.plans import bronze, layers
from vigilake.sources.lake import side_by_side
from vigilake.sources.versions import Version, Versions

#: Case column of every table that has one, by layer and grain or gold table.
CASE_COLUMNS = {"kpi_total_por_doenca": "total_casos", "casos_por_municipio_ano": "casos_ano", "casos_mensais": "casos_mes",
                "casos_por_municipio": "total_casos"}


@dataclass(frozen=True)
class Sources:
    """The raw tables that a refresh reads."""

    dimension: DataFrame
    annual: dict[str, DataFrame]
    monthly: DataFrame

    def before(self, batches: DataFrame, cutoff: str) -> Sources:
        """The same without fact rows of batches loaded at or after ``cutoff`` (a UTC time)."""
        late = batches.where(F.col("carregado_em") >= F.lit(f"{cutoff}+00:00").cast("timestamp")).select(spec.BATCH)

        def early(df: DataFrame) -> DataFrame:
            return df.join(late, spec.BATCH, "left_anti").select(*df.columns)

        return Sources(self.dimension, {name: early(df) for name, df in self.annual.items()}, early(self.monthly))


def _fingerprint(df: DataFrame, table) -> DataFrame:
    """One value for each table that changes whenever a row is added, removed or changed, in any order."""
    row = F.xxhash64(*df.columns)
    parts = [F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.sum(F.xxhash64(F.lit(1), *df.columns).cast("decimal(20,0)"))]
    return df.groupBy(table.alias("tabela")).agg(F.concat_ws(":", F.lit(",".join(df.columns)), *(p.cast("string") for p in parts)).alias("marca"))


def fingerprints(sources: Sources) -> dict[str, str]:
    """Fingerprint of the source rows of each of the 23 bronze tables; one pass over each source."""
    found = _fingerprint(sources.dimension, F.lit(spec.BRONZE_DIMENSION_TABLE))
    for grain, frames in (("anual", sources.annual.values()), ("mensal", [sources.monthly])):
        for df in frames:
            found = found.unionByName(_fingerprint(df, F.concat(F.col(spec.DISEASE_COL), F.lit(f"_{grain}"))))
    present = {r["tabela"]: r["marca"] for r in found.collect()}
    return {t: present.get(t, "") for t in bronze.BRONZE_TABLES}


def dependent_tables(changed: set[str]) -> set[str]:
    """Changed bronze tables and all that are built from them, as layer/table."""
    facts = bronze.FACT_TABLES if spec.BRONZE_DIMENSION_TABLE in changed else [t for t in bronze.FACT_TABLES if t in changed]
    grains = {t.rsplit("_", 1)[1] for t in facts}
    return {*(f"bronze/{t}" for t in changed), *(f"silver/{t}" for t in facts),
            *(f"gold/{t}" for t, grain in layers.GOLD_GRAIN.items() if grain in grains)}


def refresh_changed(versions: Versions, sources: Sources) -> tuple[Version, set[str]]:
    """Bring the lake up to date with ``sources``; returns its version and the tables rebuilt.

    The result equals a full refresh. If nothing changed, nothing is written. If a table cannot
    be built, the refresh fails and readers keep the version before it.
    """
    last, marks = versions.current(), fingerprints(sources)
    changed = {t for t, mark in marks.items() if last is None or last.inputs.get(t) != mark}
    if last is not None and not changed:
        return last, set()
    rebuilt = dependent_tables(changed)
    lake = versions.draft({t: path for t, path in (last.tables if last else {}).items() if t not in rebuilt})
    rows = dict(last.rows) if last else {}

    by_grain = {g: [d for d in spec.DISEASES if spec.bronze_table_name(d, g) in changed] for g in spec.GRAINS}
    loads = [lambda: bronze.load_annual(lake, sources.annual, by_grain["anual"])]
    if by_grain["mensal"]:
        loads.insert(0, lambda: bronze.load_monthly(lake, sources.monthly, by_grain["mensal"]))
    if spec.BRONZE_DIMENSION_TABLE in changed:
        loads.append(lambda: bronze.load_municipalities(lake, sources.dimension))
    for loaded in side_by_side(lake.spark, *loads):
        rows |= {f"bronze/{t}": n for t, n in loaded.items()}

    dimension = lake.read(lake.bronze_path(spec.BRONZE_DIMENSION_TABLE))

    def build_silver(grain: str) -> dict[str, object]:
        diseases = [d for d in spec.DISEASES if f"silver/{spec.bronze_table_name(d, grain)}" in rebuilt]
        frames = [([d], lake.read(lake.bronze_path(spec.bronze_table_name(d, grain)))) for d in diseases]
        return {f"silver/{spec.bronze_table_name(d, grain)}": n for d, n in layers.write_silver(lake, grain, frames, dimension).items()}

    for written in side_by_side(lake.spark, *(partial(build_silver, g) for g in spec.GRAINS)):
        for table, n in written.items():
            if isinstance(n, Exception):
                raise n
            rows[table] = n
    gold = [t for t in spec.GOLD_TABLES if f"gold/{t}" in rebuilt]
    for table, status, n in layers.refresh_gold(lake, tables=gold) if gold else []:
        if status != "ok":
            raise RuntimeError(f"gold table {table} could not be built")
        rows[f"gold/{table}"] = n
    tables = {f"{layer}/{table}": path for layer, table, path in layers.all_table_paths(lake)}
    return versions.publish(tables, rows, marks, last.number if last else 0), rebuilt


def case_totals(versions: Versions, version: Version) -> dict[str, tuple[int, int | None]]:
    """Rows and summed cases of every table of a version, as they are on disk."""
    columns = {t: CASE_COLUMNS.get(t.split("/")[1]) or spec.CASES.get(t.rsplit("_", 1)[-1], "nenhum") for t in version.tables}
    found = {}
    for column in set(columns.values()):
        found |= versions.lake(version).summed_tables({t: version.tables[t] for t, c in columns.items() if c == column}, column)
    return found
