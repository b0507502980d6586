"""Helpers the corpus operators share: tables kept between steps and bounded slices of text."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from vigilake.sources.lake import scratch_root

#: Bytes of text that a task turns into arrays or tokens at a time; one longer text stands alone.
SLICE_BYTES = 2 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that driver and executors share."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to ``path`` and read it back. What the write has shuffled is deleted with its end;
    otherwise it stays on the executors' disks until the driver happens to collect its garbage."""
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and later steps that
    read the table several times do not compute it again.
    """
    return _write(df, scratch_path(df.sparkSession, name), compression)


@contextmanager
def kept_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`keep`, for a table that nothing reads after this block: it is deleted then."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        yield _write(df, path)
    finally:
        own = spark._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


def return_memory() -> None:
    """Return to the system what a task has freed.

    Python processes outlive their tasks, and the C library keeps freed memory for them, which
    adds up over the steps of a long job; so does Arrow's own pool. The former is left out where
    the C library has no such call.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def first_row_id() -> int:
    """Number of this task's first row; counting on from it tells all rows of a table apart."""
    return TaskContext.get().partitionId() << 33


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``most`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_parts(text: str, seam: regex.Pattern, most: int = SLICE_BYTES // 2) -> Iterator[str]:
    """Cut a long text at the first matches of ``seam`` after every ``most`` characters."""
    start = 0
    while len(text) - start > most and (cut := seam.search(text, start + most)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text
