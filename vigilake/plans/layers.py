"""Silver and gold refresh jobs over a lake, and the whole-lake refresh by stage.

Each refresh stages its output and swaps it in only after the write committed, so a failed
table keeps its previous version. Failures are reported per table and the other tables
proceed; gold refuses to build from a grain whose silver is missing or just failed.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.operators import gold, silver
from vigilake.plans import bronze as bronze_jobs
from vigilake.sources.lake import Lake, side_by_side
from vigilake.sources.versions import Version, Versions

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "all")
GOLD_GRAIN = {"kpi_total_por_doenca": "anual", "casos_por_municipio_ano": "anual",
              "casos_mensais": "mensal", "casos_por_municipio": "anual"}


def write_silver(lake: Lake, grain: str, groups, dimension: DataFrame) -> dict[str, object]:
    """Write silver for ``groups`` — (diseases, bronze frame) pairs — in one pass.

    If that write fails, each disease is retried on its own so that only the failing
    diseases are lost; their previous silver rows stay in place.
    """
    def build(frames):
        if grain == "anual":
            return silver.silver_annual(frames, dimension)
        return silver.silver_monthly(reduce(DataFrame.unionByName, frames), dimension)

    groups = [(list(ds), df) for ds, df in groups if ds]
    if not groups:
        return {}
    diseases = [d for ds, _ in groups for d in ds]
    try:
        return dict(lake.replace_partitions(build([df for _, df in groups]), grain, diseases))
    except Exception as exc:
        log.warning("silver %s combined write failed (%s); retrying per disease", grain, exc)
    out: dict[str, object] = {}
    for ds, df in groups:
        for d in ds:
            try:
                one = df.where(F.col(spec.DISEASE_COL) == d) if len(ds) > 1 else df
                out.update(lake.replace_partitions(build([one]), grain, [d]))
            except Exception as exc:
                log.warning("silver %s_%s failed: %s", d, grain, exc)
                out[d] = exc
    return out


def _bronze_frames(lake: Lake, grain: str, strict: bool = False):
    frames, errors = {}, {}
    for d in spec.DISEASES:
        path = lake.bronze_path(spec.bronze_table_name(d, grain))
        if not lake.is_committed(path):
            errors[d] = FileNotFoundError(path)
            continue
        df = lake.read(path)
        if grain == "anual":
            try:
                silver.conform_annual(df, strict=strict)
            except ValueError as exc:
                errors[d] = exc
                continue
        frames[d] = df
    return frames, errors


def refresh_silver(lake: Lake, strict: bool = False, grains=spec.GRAINS) -> list[tuple[str, str, int | None]]:
    """Rebuild silver from the lake's bronze; one report row per disease and grain."""
    dim_path = lake.bronze_path(spec.BRONZE_DIMENSION_TABLE)

    def refresh(grain: str) -> list[tuple[str, str, int | None]]:
        report = []
        frames, errors = _bronze_frames(lake, grain, strict=strict)
        groups = [([d], df) for d, df in frames.items()]
        results = {} if not lake.is_committed(dim_path) else write_silver(lake, grain, groups, lake.read(dim_path))
        if not lake.is_committed(dim_path):
            errors.update({d: FileNotFoundError(dim_path) for d in frames})
        for d in spec.DISEASES:
            r = errors.get(d, results.get(d))
            table = spec.bronze_table_name(d, grain)
            if isinstance(r, int):
                report.append((table, "ok", r))
            else:
                log.warning("silver %s not rebuilt: %s", table, r)
                report.append((table, "erro", None))
        return report

    return [row for rows in side_by_side(lake.spark, *(partial(refresh, g) for g in grains)) for row in rows]


def _silver_complete(lake: Lake, grain: str) -> bool:
    return all(lake.is_committed(lake.silver_path(d, grain)) for d in spec.DISEASES)


def refresh_gold(lake: Lake, failed_grains=(), tables=spec.GOLD_TABLES) -> list[tuple[str, str, int | None]]:
    """Rebuild the four gold tables, or only ``tables``, from the lake's silver."""
    spark = lake.spark
    builders = {
        "kpi_total_por_doenca": lambda a, m: gold.kpi_total_by_disease(spark, a),
        "casos_por_municipio_ano": lambda a, m: gold.cases_by_municipality_year(a),
        "casos_mensais": lambda a, m: gold.monthly_cases(m),
        "casos_por_municipio": lambda a, m: gold.cases_by_municipality(a),
    }
    ready = {g: _silver_complete(lake, g) and g not in failed_grains for g in spec.GRAINS}
    staged = lake._scratch("staging")

    def write(table: str, annual: DataFrame | None, monthly: DataFrame | None) -> tuple[str, str, int | None]:
        if not ready[GOLD_GRAIN[table]]:
            return table, "erro", None
        try:
            return table, "ok", lake.replace(builders[table](annual, monthly), lake.gold_path(table))
        except Exception as exc:
            log.warning("gold %s failed: %s", table, exc)
            return table, "erro", None

    def write_annual(tables: list[str]) -> list[tuple[str, str, int | None]]:
        # These tables sum annual silver further: it is scanned and reduced once for them. Written out,
        # these few rows lie in a few files; kept in memory, in as many parts as the shuffle had.
        annual = None
        if ready["anual"] and tables:
            try:
                totals = gold.annual_totals(lake.read_silver("anual"))
                totals.write.mode("errorifexists").parquet(staged)
                annual = lake.read(staged, totals.schema)
            except Exception as exc:
                log.warning("annual silver could not be summed: %s", exc)
                ready["anual"] = False
        return side_by_side(spark, *(partial(write, t, annual, None) for t in tables))

    def write_monthly(tables: list[str]) -> list[tuple[str, str, int | None]]:
        return [write(t, None, lake.read_silver("mensal")) for t in tables]

    of_grain = {g: [t for t in builders if t in tables and GOLD_GRAIN[t] == g] for g in spec.GRAINS}
    rows = side_by_side(spark, lambda: write_monthly(of_grain["mensal"]), lambda: write_annual(of_grain["anual"]))
    lake._delete_own(staged)
    return sorted((row for part in rows for row in part), key=lambda row: list(builders).index(row[0]))


def refresh_layers(lake: Lake, spark: SparkSession, source_dir: str, etapa: str = "all"):
    """Rebuild the chosen stage(s) in order; rows (camada, tabela, status, linhas)."""
    if etapa not in STAGES:
        raise ValueError(f"unknown stage {etapa!r}; expected one of {', '.join(STAGES)}")
    rows = []
    if etapa in ("bronze", "all"):
        rows += [("bronze", t, "ok", n) for t, n in bronze_jobs.full_load(lake, spark, source_dir).items()]
    failed = set()
    if etapa in ("silver", "all"):
        srep = refresh_silver(lake)
        rows += [("silver", t, s, n) for t, s, n in srep]
        failed = {t.rsplit("_", 1)[1] for t, s, _ in srep if s == "erro"}
    if etapa in ("gold", "all"):
        rows += [("gold", t, s, n) for t, s, n in refresh_gold(lake, failed)]
    return rows


def publish_silver(versions: Versions, grain: str, groups, dimension: DataFrame) -> Version:
    """Rebuild the silver tables of the diseases in ``groups`` and publish them in one step.

    All other tables stay as they are. If one disease fails, none is replaced.
    """
    last = versions.current()
    rebuilt = [d for ds, _ in groups for d in ds]
    own = {f"silver/{spec.bronze_table_name(d, grain)}": d for d in rebuilt}
    tables = {t: path for t, path in (last.tables if last else {}).items() if t not in own}
    lake = versions.draft(tables)
    counts = write_silver(lake, grain, groups, dimension)
    failed = {d: n for d, n in counts.items() if isinstance(n, Exception)}
    if failed:
        raise RuntimeError(f"silver build failed for {', '.join(failed)}") from next(iter(failed.values()))
    tables |= {t: lake.silver_path(d, grain) for t, d in own.items()}
    rows = (last.rows if last else {}) | {t: counts[d] for t, d in own.items()}
    return versions.publish(tables, rows, last.inputs if last else {}, last.number if last else 0)


def all_table_paths(lake: Lake) -> list[tuple[str, str, str]]:
    """(layer, table, path) for the 49 tables of a complete lake."""
    out = [("bronze", t, lake.bronze_path(t)) for t in bronze_jobs.BRONZE_TABLES]
    out += [("silver", spec.bronze_table_name(d, g), lake.silver_path(d, g)) for g in spec.GRAINS for d in spec.DISEASES]
    out += [("gold", t, lake.gold_path(t)) for t in spec.GOLD_TABLES]
    return out
