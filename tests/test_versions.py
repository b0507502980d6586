"""Published versions: readers, restoring, conflicts, and refreshes of only what changed."""

from collections import Counter
from threading import Event, Thread

import pytest
from pyspark.sql import functions as F

from vigilake import jobs, spec
from vigilake.plans import changes, derived, layers
from vigilake.sources import extracts


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def refreshed(spark, src):
    """A lake refreshed with the batches before 2025, then with all."""
    versions, sources = jobs._fresh_versions(spark), jobs._sources(spark, src)
    old, _ = changes.refresh_changed(versions, sources.before(extracts.batches(spark, src), jobs.CUTOFF))
    new, rebuilt = changes.refresh_changed(versions, sources)
    return versions, sources, old, new, rebuilt


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_partial_refresh_equals_a_full_one(spark, refreshed):
    versions, sources, old, new, rebuilt = refreshed
    assert rebuilt and len(new.tables) == 49 and set(new.tables) - rebuilt
    assert all(new.tables[t] == old.tables[t] for t in set(new.tables) - rebuilt)
    full, everything = changes.refresh_changed(jobs._fresh_versions(spark), sources)
    assert everything == set(full.tables) and full.rows == new.rows
    for table in new.tables:
        assert rows(spark.read.parquet(new.tables[table])) == rows(spark.read.parquet(full.tables[table])), table


def test_refresh_without_changes_writes_nothing(refreshed):
    versions, sources, _, new, _ = refreshed
    before = versions.numbers()
    assert changes.refresh_changed(versions, sources) == (new, set())
    assert versions.numbers() == before


def test_changed_dimension_rebuilds_all_but_bronze_facts(refreshed):
    assert changes.dependent_tables({"municipio"}) == {t for t in refreshed[3].tables if t == "bronze/municipio" or not t.startswith("bronze/")}
    assert changes.dependent_tables({"colera_mensal"}) == {"bronze/colera_mensal", "silver/colera_mensal", "gold/casos_mensais"}


def test_fingerprint_tells_repeats_and_ignores_order(spark, src):
    s = jobs._sources(spark, src)
    marks = changes.fingerprints(s)
    shuffled = changes.Sources(s.dimension.orderBy(F.rand()), s.annual, s.monthly.repartition(7))
    assert changes.fingerprints(shuffled) == marks
    twice = changes.Sources(s.dimension, s.annual, s.monthly.unionByName(s.monthly.where("doenca = 'colera'").limit(1)))
    assert {t for t, m in changes.fingerprints(twice).items() if m != marks[t]} == {"colera_mensal"}


def test_restored_version_has_the_old_rows(spark, src):
    report = {(r.camada, r.tabela): r for r in jobs.restore_lake_version(spark, src).collect()}
    assert len(report) == 49 and all(r.linhas == r.linhas_1 for r in report.values())
    assert any(r.linhas_1 != r.linhas_2 for r in report.values())
    assert report["bronze", "municipio"].casos is None
    monthly = jobs._sources(spark, src).before(extracts.batches(spark, src), jobs.CUTOFF).monthly
    kept = monthly.where(F.col("ano").between(spec.FIRST_YEAR, spec.LAST_YEAR)).where("doenca = 'dengue'")
    assert report["bronze", "dengue_mensal"].linhas == kept.count()
    total = sum(r.casos or 0 for (layer, t), r in report.items() if layer == "gold" and t == "casos_por_municipio_ano")
    assert total == report["gold", "casos_por_municipio"].casos == report["gold", "kpi_total_por_doenca"].casos


def test_readers_see_whole_versions_during_replacements(spark):
    """A reader that never pauses finds both tables with the same number, whatever is being replaced."""
    versions, seen, errors, done = jobs._fresh_versions(spark), [], [], Event()

    def publish(n):
        lake, last = versions.draft({}), versions.current()
        tables = {t: lake.gold_path(t) for t in ("a", "b")}
        for path in tables.values():
            lake.replace(spark.range(n, n + 1), path)
        versions.publish({f"gold/{t}": p for t, p in tables.items()}, {}, {}, last.number if last else 0)

    def read():
        while not done.is_set():
            try:
                lake = versions.lake()
                seen.append(tuple(lake.read(lake.gold_path(t)).first().id for t in ("a", "b")))
            except Exception as error:
                errors.append(error)

    publish(0)
    reader = Thread(target=read)
    reader.start()
    for n in range(1, 6):
        publish(n)
    done.set()
    reader.join()
    assert not errors and len(set(seen)) > 1 and all(a == b for a, b in seen)


def test_publishing_on_an_outdated_version_fails(spark):
    versions = jobs._fresh_versions(spark)
    versions.publish({"gold/a": "one"}, {}, {}, 0)
    with pytest.raises(Exception, match="exist"):
        versions.publish({"gold/a": "two"}, {}, {}, 0)
    assert versions.current().tables == {"gold/a": "one"}


def test_failed_rebuild_keeps_the_published_disease(spark, src):
    versions, dimension = jobs._fresh_versions(spark), derived.bronze_dimension(spark, src)
    frame = derived.bronze_annual_frames(spark, src)[spec.ANNUAL_SOURCE_OF["malaria"]].where("doenca = 'malaria'")
    layers.publish_silver(versions, "anual", [(["malaria"], frame)], dimension)
    before = rows(versions.lake().read_silver("anual"))
    broken = frame.withColumn("raca_branca", F.raise_error(F.lit("made up for the test")).cast("long"))
    with pytest.raises(RuntimeError, match="malaria"):
        layers.publish_silver(versions, "anual", [(["malaria"], broken)], dimension)
    assert before and rows(versions.lake().read_silver("anual")) == before
    layers.publish_silver(versions, "anual", [(["malaria"], frame.limit(0))], dimension)  # an empty result replaces the rows too
    assert versions.lake().read_silver("anual").isEmpty()


def test_silver_tables_of_one_refresh_are_read_together(refreshed):
    versions, _, old, new, _ = refreshed
    for version in (old, new):
        plan = versions.lake(version).read_silver("mensal")._jdf.queryExecution().executedPlan().toString()
        folders = {path.rsplit("/", 1)[0] for t, path in version.tables.items() if t.startswith("silver/") and t.endswith("_mensal")}
        assert plan.count("FileScan parquet") == len(folders) < len(spec.DISEASES)
