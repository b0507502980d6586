"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (signs and a fast Hadamard transform, three times over); its
bucket is the axis that it then lies nearest to. Several such axes make one bucket and several
buckets one vector's places, among them those of the runner-up axes. Vectors that share a
bucket are compared by exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.components import components
from vigilake.llm.tables import keep
from vigilake.llm.vectors import matrix, usable, widened

#: Vectors on each side of a comparison: a larger bucket is compared in blocks.
BLOCK = 1024
#: Rows of shared buckets compared in one call, on average.
CELL = 4096
#: Share of the pairs just at the least cosine that may meet in no table.
MISSED = 3e-4
LEAST_TABLES = 10


def rotate(rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Rows turned by a random rotation; their number of columns is a power of two."""
    n, width = rows.shape
    for _ in range(3):
        rows = rows * random.choice((-1.0, 1.0), width)
        step = 1
        while step < width:
            pairs = rows.reshape(n, -1, 2, step)
            rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(n, width)
            step *= 2
        rows = rows / math.sqrt(width)
    return rows


def buckets(rows: np.ndarray, tables: int, axes: int, seed: int = 0) -> np.ndarray:
    """Buckets of unit vectors: for each table the nearest axes' and, for each axis, the one
    with its runner-up instead. Bucket numbers rise from table to table."""
    random, codes = np.random.default_rng(seed), []
    at, size = np.arange(len(rows)), 2 * rows.shape[1]
    for table in range(tables):
        best, second = [], []
        for _ in range(axes):
            turned = rotate(rows, random)
            both = np.concatenate((turned, -turned), 1)
            best.append(both.argmax(1))
            both[at, best[-1]] = -np.inf
            second.append(both.argmax(1))
        for changed in range(-1, axes):
            code = np.full(len(rows), table, "i8")
            for i in range(axes):
                code = code * size + (second if i == changed else best)[i]
            codes.append(code)
    return np.stack(codes, 1)


def tables_needed(width: int, axes: int, least: float) -> int:
    """Tables with which all but ``MISSED`` of the pairs at a cosine of ``least`` share a bucket.

    More axes make it rarer that a pair meets in one table; how rare is counted on random pairs.
    """
    random = np.random.default_rng(1)
    x, y = random.standard_normal((2, 4096, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y *= math.sqrt(max(0.0, 1 - least * least)) / np.linalg.norm(y, axis=1, keepdims=True)
    a, b = buckets(x, 1, axes), buckets(least * x + y, 1, axes)
    met = (a[:, :, None] == b[:, None]).any((1, 2)).mean()
    return max(LEAST_TABLES, math.ceil(math.log(MISSED) / math.log1p(-min(max(met, 1 / len(x)), 0.9))))


def _groups(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches in a symmetric matrix of links."""
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(least, np.where(linked, least, np.iinfo("i8").max).min(1, initial=np.iinfo("i8").max))
    return least


def _met_before(codes: np.ndarray, left: np.ndarray, right: np.ndarray, bucket: int) -> np.ndarray:
    """Whether rows of two blocks also share a bucket with a smaller number."""
    row, place = np.nonzero(codes < bucket)
    _, value, count = np.unique(codes[row, place], return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1  # only buckets of several rows matter
    row, value = row[count[value] > 1], number[value[count[value] > 1]]
    met = np.zeros((len(left), len(right)), bool)
    for start in range(0, number[-1] + 1 if len(number) else 0, BLOCK):
        some = (value >= start) & (value < start + BLOCK)
        inside = np.zeros((len(codes), BLOCK), "f4")
        inside[row[some], value[some] - start] = 1
        inside = inside[:, :value[some].max() - start + 1]
        met |= inside[left] @ inside[right].T > 0
    return met


def compare(ids: np.ndarray, rows: np.ndarray, codes: np.ndarray, left: np.ndarray, right: np.ndarray, bucket: int,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between two blocks of a bucket (the same block twice is one block with itself).

    Returns for each row the number of links that no earlier bucket has, so that a sum over
    all buckets counts each once, and the smallest id that it reaches inside the blocks.
    """
    counts = np.zeros(len(ids), "i8")
    near = (rows[left] @ rows[right].T >= least) & (ids[left][:, None] != ids[right])
    if not near.any():
        return counts, ids
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[np.ix_(left, right)] = near
    linked |= linked.T
    new = linked[np.ix_(left, right)] & ~_met_before(codes, left, right, bucket)
    counts[left] = new.sum(1)
    counts[right] = new.sum(0)
    return counts, _groups(linked, ids)


def near_duplicates(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label", tables: int | None = None) -> DataFrame:
    """Link vectors with the same label whose cosine is at least ``least``.

    Returns for each row the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest key reachable by links, its own included) and ``kept`` (whether
    that is its own). Vectors that are null, zero or hold a null or non-finite component, and
    rows without a label or key, link with nothing. Rows with equal keys do not link with each
    other and share their links. The number of axes in a bucket follows the number of vectors,
    so that unlike vectors seldom share one, and the number of ``tables`` follows the axes: at
    every size, about three in ten thousand of the pairs just at a cosine of ``least`` meet in
    no table. For 0.93 and 64 components that takes 11 tables up to 131,071 vectors, 17 up to
    16.7 million and 26 beyond.
    """
    all_rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    own = all_rows.where(usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    total, width = own.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(2, 1 << max(0, (width or 1) - 1).bit_length())
    axes = math.ceil(math.log(16 * total + 2) / math.log(2 * width))
    tables = tables or tables_needed(width, axes, least)

    @F.arrow_udf("array<long>")
    def hashed(batch: pa.Array) -> pa.Array:
        codes = buckets(widened(matrix(batch), width), tables, axes)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * codes.shape[1], pa.int32()), pa.array(codes.ravel()))

    own = keep(own.select("*", F.monotonically_increasing_id().alias("row"), hashed("vector").alias("codes")), "hashed-vectors")
    places = own.select("row", "label", F.explode("codes").alias("bucket"))
    shared = places.groupBy("label", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select("label", "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    met = places.join(shared, ["label", "bucket"]).withColumn("own", F.pmod(F.xxhash64("row"), "blocks"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = keep(met.select("row", "label", "bucket", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")), "shared-buckets")

    def links(cell: pa.Table) -> pa.Table:
        ids, own, *parts = (cell[c].to_numpy() for c in ("id", "own", "y", "x", "bucket"))
        parts.append(cell["label"].combine_chunks().dictionary_encode().indices.to_numpy())
        rows = widened(matrix(cell["vector"].combine_chunks()), width)
        codes = cell["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort(parts)
        ends = np.flatnonzero(np.any([np.diff(p[order]) != 0 for p in parts], 0)) + 1
        found = []
        for at in np.split(order, ends):
            y, x, bucket = (p[at[0]] for p in parts[:3])
            counts, least_id = compare(ids[at], rows[at], codes[at], np.flatnonzero(own[at] == x), np.flatnonzero(own[at] == y), bucket, least)
            some = (least_id != ids[at]) | (counts > 0)
            found.append((ids[at][some], counts[some], least_id[some]))
        return pa.table(dict(zip(("id", "links", "least"), map(np.concatenate, zip(*found)))))

    # Most buckets hold a few vectors only, so one call compares many of them.
    cell = F.pmod(F.xxhash64("label", "bucket", "x", "y"), F.lit(met.count() // CELL + 1))
    found = met.join(own.select("row", "id", "vector", "codes"), "row").groupBy(cell.alias("cell"))
    found = keep(found.applyInArrow(links, "id long, links long, least long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(found, "id", "least")
    result = all_rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
