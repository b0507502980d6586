"""The layered Parquet lake: where tables live, how they are replaced, how they are read.

Layout under a root directory::

    bronze/municipio/                 cleaned dimension
    bronze/<doenca>_<grao>/           one table per disease and grain, source columns kept
    silver/anual/doenca=<doenca>/     annual silver, one directory per disease
    silver/mensal/doenca=<doenca>/    monthly silver, one directory per disease
    gold/<table>/                     the four gold tables

A table counts as present only when its directory holds a ``_SUCCESS`` commit marker.
Every replacement is staged: the new data is written to a private staging directory and
swapped in only after the write has committed, so a failed job leaves the previous table
intact. Replaced versions move to ``_retired/`` under the root; ``Lake.prune`` deletes those
that the same ``Lake`` wrote. The swap is two renames; on HDFS they are atomic per directory,
on object stores they are copies. In between, readers can find no table; those that must not
go through the published versions of ``vigilake.sources.versions``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake import spec

COMMIT_MARKER = "_SUCCESS"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, count: int):
    """Within this block, a task that splits its rows over up to ``count`` tables keeps a file open
    for each. Otherwise it would first sort all its rows by table, in memory and then on disk.
    A higher number that is set already stays."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, str(max(count, int(before or 0))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs that don't need each other at the same time; returns their results in order.

    The tasks of one fill the cores that the others leave idle while they plan, start or end. If
    a job fails, the others still end before its error is raised.
    """
    # Writes change this setting for the whole session; set here, it stays the same for all of them.
    with open_files(spark, len(spec.DISEASES)), ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session that has none gets a private folder; on a cluster, where executors
    could not see it, the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="vigilake-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


class Lake:
    """A lake rooted at ``root``; all paths are Hadoop paths (local, HDFS, object store)."""

    def __init__(self, spark: SparkSession, root: str, rebalance_writes: bool = False):
        """Each task of a fan-out write writes one file per table it holds rows for.
        ``rebalance_writes`` shuffles the rows by their split key first (AQE splits a hot key and
        merges small ones): fewer, evenly sized files at the price of moving every row once."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.rebalance_writes = rebalance_writes
        self._written: set[str] = set()  # tables whose present version this object wrote
        self._replaced: list[str] = []  # retired versions that it wrote before

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "lake", rebalance_writes: bool = False) -> "Lake":
        """A new, empty lake under the session's shared scratch folder."""
        return cls(spark, f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}", rebalance_writes)

    # paths -------------------------------------------------------------------------------
    def bronze_path(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver_root(self, grain: str) -> str:
        return f"{self.root}/silver/{grain}"

    def silver_path(self, disease: str, grain: str) -> str:
        return f"{self.silver_root(grain)}/{spec.DISEASE_COL}={disease}"

    def gold_path(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def _scratch(self, kind: str) -> str:
        return f"{self.root}/_{kind}/{uuid.uuid4().hex}"

    # file system -------------------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _jpath(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def is_committed(self, path: str) -> bool:
        """True when the table directory exists and carries the commit marker."""
        fs, _ = self._fs(path)
        return bool(fs.exists(self._jpath(f"{path}/{COMMIT_MARKER}")))

    def _mark_committed(self, path: str) -> None:
        fs, _ = self._fs(path)
        fs.create(self._jpath(f"{path}/{COMMIT_MARKER}"), True).close()

    def _delete_own(self, path: str) -> None:
        """Delete a staging directory this lake created in the current run."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def _swap_in(self, staged: str, target: str) -> None:
        """Move a committed staging directory into place.

        The previous table, if any, is moved aside to ``_retired/`` under the lake root and
        kept there as a rollback point until ``prune``.
        """
        fs, target_p = self._fs(target)
        parent = target_p.getParent()
        if not fs.exists(parent):
            fs.mkdirs(parent)
        retired = None
        if fs.exists(target_p):
            retired = self._scratch("retired")
            fs.mkdirs(self._jpath(retired).getParent())
            if not fs.rename(target_p, self._jpath(retired)):
                raise OSError(f"could not retire {target}")
        if not fs.rename(self._jpath(staged), target_p):
            if retired is not None:
                fs.rename(self._jpath(retired), target_p)
            raise OSError(f"could not swap in {target}")
        if not self.is_committed(target):
            self._mark_committed(target)
        if retired is not None and target in self._written:
            self._replaced.append(retired)
        self._written.add(target)

    def prune(self) -> int:
        """Delete replaced versions that this object wrote itself; returns how many.

        Versions from earlier runs stay. Call it when no reader uses a replaced version.
        """
        pruned = len(self._replaced)
        while self._replaced:
            self._delete_own(self._replaced.pop())
        return pruned

    def empty_partition(self, target: str) -> None:
        """Replace a silver directory with a committed directory that holds no rows."""
        staged = self._scratch("staging")
        fs, _ = self._fs(staged)
        fs.mkdirs(self._jpath(staged))
        self._mark_committed(staged)
        self._swap_in(staged, target)

    def count_tables(self, paths: dict[str, str]) -> dict[str, int]:
        """Row counts of many committed tables in one job (rows grouped by file directory)."""
        return {name: rows for name, (rows, _) in self.summed_tables(paths, "_row").items()}

    def summed_tables(self, paths: dict[str, str], column: str) -> dict[str, tuple[int, int | None]]:
        """Row counts of many committed tables and the sums of their ``column``, in one job. The sum
        is None where a table has no such column or nothing to sum."""
        names = {"/".join(p.rstrip("/").rsplit("/", 2)[-2:]): n for n, p in paths.items()}
        found = dict.fromkeys(paths, (0, None))
        if not paths:
            return found
        files = self._file_totals(list(paths.values()), column)
        folder = F.substring_index(F.regexp_replace("_file", "/[^/]*$", ""), "/", -2)
        for row in files.groupBy(folder.alias("_dir")).agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum")).collect():
            found[names[row["_dir"]]] = (row["rows"], row["sum"])
        return found

    def _file_totals(self, paths: list[str], column: str) -> DataFrame:
        """Rows and summed ``column`` of every file under ``paths``. Only these few rows need their
        path taken apart; doing that for every row of a table takes longer than reading it."""
        # A fixed one-column schema: no inference (empty tables have no footer to read) and no
        # other column decoded.
        return self.spark.read.schema(f"{column} bigint").parquet(*paths).groupBy(F.col("_metadata.file_path").alias("_file")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(column).alias("sum"))

    # writes ------------------------------------------------------------------------------
    def replace(self, df: DataFrame, target: str) -> int:
        """Replace the table at ``target`` with ``df``; returns the rows written.

        The count is observed during the write, so the data is not scanned twice. An empty
        frame still leaves a committed table that carries its schema.
        """
        staged = self._scratch("staging")
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(staged)
        self._swap_in(staged, target)
        return int(obs.get["rows"])

    def replace_fanout(self, df: DataFrame, key: str, targets: dict[str, str]) -> dict[str, int]:
        """Write ``df`` once, split by the values of ``key``, replacing one table per value.

        ``targets`` maps each expected key value to its table directory. All tables are
        written in a single pass over the input; row counts per table are observed during
        that pass. A value without rows still gets an empty committed table with the schema.
        Rows whose key is not in ``targets`` are rejected before anything is swapped.
        """
        staged = self._scratch("staging")
        part = "_part"
        metrics = [F.count(F.when(F.col(key) == F.lit(v), 1)).alias(f"n{i}") for i, v in enumerate(targets)]
        metrics.append(F.count(F.lit(1)).alias("all"))
        obs = Observation()
        out = df.withColumn(part, F.col(key))
        if self.rebalance_writes:
            out = out.hint("rebalance", part)
        with open_files(df.sparkSession, len(targets)):
            out.observe(obs, *metrics).write.mode("errorifexists").partitionBy(part).parquet(staged)
        got = obs.get
        counts = {v: int(got[f"n{i}"]) for i, v in enumerate(targets)}
        if sum(counts.values()) != int(got["all"]):
            self._delete_own(staged)
            raise ValueError(f"rows with {key} outside the expected tables")
        for v, target in targets.items():
            if counts[v] > 0:
                self._swap_in(f"{staged}/{part}={v}", target)
            else:
                self.replace(self.spark.createDataFrame([], df.schema), target)
        self._delete_own(staged)
        return counts

    def replace_partitions(self, df: DataFrame, grain: str, diseases) -> dict[str, int]:
        """Replace the silver directories of ``diseases`` with ``df``'s rows, per disease."""
        return self.replace_partitions_at(df, self.silver_root(grain), diseases)

    def replace_partitions_at(self, df: DataFrame, root: str, diseases, rebalance: bool | None = None) -> dict[str, int]:
        """Replace the ``doenca=<d>`` directories under ``root`` for ``diseases``, per disease.

        Files carry no disease column (the directory names it); a disease that becomes
        empty keeps a committed directory without rows, so its old rows disappear. Other
        diseases' directories are not touched. ``rebalance`` overrides the lake's
        ``rebalance_writes``: rows that come in many small partitions need it.
        """
        staged = self._scratch("staging")
        metrics = [F.count(F.when(F.col(spec.DISEASE_COL) == F.lit(d), 1)).alias(f"n{i}")
                   for i, d in enumerate(diseases)]
        metrics.append(F.count(F.lit(1)).alias("all"))
        obs = Observation()
        if rebalance is None:
            rebalance = self.rebalance_writes
        out = df.hint("rebalance", spec.DISEASE_COL) if rebalance else df
        with open_files(df.sparkSession, len(diseases)):
            out.observe(obs, *metrics).write.mode("errorifexists").partitionBy(spec.DISEASE_COL).parquet(staged)
        got = obs.get
        counts = {d: int(got[f"n{i}"]) for i, d in enumerate(diseases)}
        if sum(counts.values()) != int(got["all"]):
            self._delete_own(staged)
            raise ValueError("silver rows for a disease outside the rebuilt set")
        for d in diseases:
            target = f"{root}/{spec.DISEASE_COL}={d}"
            if counts[d] > 0:
                self._swap_in(f"{staged}/{spec.DISEASE_COL}={d}", target)
            else:
                self.empty_partition(target)
        self._delete_own(staged)
        return counts

    # reads -------------------------------------------------------------------------------
    def read(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_silver(self, grain: str) -> DataFrame:
        """All diseases of a silver grain, read with an explicit schema (keys stay text)."""
        return self.read_partitioned(self.silver_root(grain), SILVER_SCHEMAS[grain])

    def read_partitioned(self, root: str, schema: T.StructType) -> DataFrame:
        """A table of ``doenca=<d>`` directories, with the disease as a column; a filter on
        the disease prunes directories."""
        if not self.exists(root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(root).select(*schema.names)


def _schema(columns, text) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType() if c in text else T.LongType()) for c in columns])


_TEXT = {spec.CODE, spec.NAME, spec.YEAR, spec.MONTH, spec.KIND, spec.DISEASE_COL}
SILVER_SCHEMAS = {
    "anual": _schema(spec.SILVER_ANNUAL_COLUMNS, _TEXT),
    "mensal": _schema(spec.SILVER_MONTHLY_COLUMNS, _TEXT),
}
