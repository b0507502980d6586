"""Published versions of a lake: every reader sees all tables of one version.

Tables of a version lie in folders that never change once they are published. A version is
a small numbered file that names the folder of every table; it appears under its number in
one step, and the highest number counts. So a reader finds either the old tables or the new
ones, never none and never a mix, and an older version is restored by publishing its list
again. A version shares the folders of the tables that did not change with the one before.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vigilake import spec
from vigilake.sources.lake import SILVER_SCHEMAS, Lake


@dataclass(frozen=True)
class Version:
    """``tables`` maps layer/table to its folder, ``rows`` to its row count; ``inputs`` holds the
    fingerprints of the source rows that the tables were built from."""

    number: int
    tables: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    inputs: dict[str, str] = field(default_factory=dict)


class VersionLake(Lake):
    """The lake of one version. Tables that are not in ``shared`` are written to a folder of its own."""

    def __init__(self, spark: SparkSession, root: str, shared: dict[str, str]):
        super().__init__(spark, root)
        self.shared = shared

    def bronze_path(self, table: str) -> str:
        return self.shared.get(f"bronze/{table}") or super().bronze_path(table)

    def silver_path(self, disease: str, grain: str) -> str:
        return self.shared.get(f"silver/{spec.bronze_table_name(disease, grain)}") or super().silver_path(disease, grain)

    def gold_path(self, table: str) -> str:
        return self.shared.get(f"gold/{table}") or super().gold_path(table)

    def read_silver(self, grain: str) -> DataFrame:
        """All diseases that have a table; a filter on the disease skips the tables of the others.

        Tables of one folder are read together: read one by one, they would be cut into so many
        small tasks that totals hardly shrink before they are shuffled.
        """
        schema, folders = SILVER_SCHEMAS[grain], {}
        for path in (self.silver_path(d, grain) for d in spec.DISEASES):
            if self.is_committed(path):
                folders.setdefault(path.rsplit("/", 1)[0], []).append(path)
        frames = [self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)
                  for folder, paths in folders.items()]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)


class Versions:
    """The published versions under a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._files = Lake(spark, self.root)

    def _path(self, number: int) -> str:
        return f"{self.root}/_published/{number:010}.json"

    def numbers(self) -> list[int]:
        fs, folder = self._files._fs(f"{self.root}/_published")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def read(self, number: int) -> Version:
        fs, path = self._files._fs(self._path(number))
        stream = fs.open(path)
        try:
            return Version(number, **json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def current(self) -> Version | None:
        """The version that readers see now, if any was published."""
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else None

    def lake(self, version: Version | None = None) -> VersionLake:
        """Read access to all tables of a version, by default the current one."""
        version = version or self.current()
        return VersionLake(self.spark, self.root, version.tables if version else {})

    def draft(self, shared: dict[str, str]) -> VersionLake:
        """A lake to build the next version in. Nobody reads it before it is published."""
        return VersionLake(self.spark, f"{self.root}/data/{uuid.uuid4().hex}", shared)

    def publish(self, tables: dict[str, str], rows: dict[str, int], inputs: dict[str, str], after: int) -> Version:
        """Make a version current. ``after`` is the number of the version that it was built on (0 for
        none): if another one was published meanwhile, this one fails instead of undoing it."""
        version = Version(after + 1, tables, rows, inputs)
        content = {k: v for k, v in asdict(version).items() if k != "number"}
        fs, target = self._files._fs(self._path(version.number))
        written = self._files._jpath(f"{self.root}/_published/{uuid.uuid4().hex}.new")
        stream = fs.create(written, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        # Unlike FileSystem, FileContext never replaces an existing file by a rename.
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self.spark._jsc.hadoopConfiguration())
        options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        context.rename(context.makeQualified(written), context.makeQualified(target), options)
        return version

    def restore(self, version: Version) -> Version:
        """Make the tables of an earlier version current again, all in one step."""
        return self.publish(version.tables, version.rows, version.inputs, self.numbers()[-1])
