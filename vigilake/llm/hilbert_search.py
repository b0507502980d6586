"""Nearest neighbours from several Hilbert curve orderings.

Each ordering projects the vectors to a few random directions, shifts the grid and sorts the
cells along a Hilbert curve, which keeps what is near in space near in order. The order is
cut into key ranges of equal size, as narrow as the data allow. A query meets the vectors of
its own range and of the ranges beside it; the nearest of all orderings are merged and ranked
by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.tables import keep
from vigilake.llm.vectors import matrix, usable, widened

#: Vectors compared at a time: the most that one task holds of a key range.
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (one row of non-negative integers each) along the Hilbert curve."""
    x = cells.T.astype("i8").copy()
    top = 1 << bits - 1
    q = top
    while q > 1:  # undo the rotations of each level, from the coarsest on
        for i in range(len(x)):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & q - 1)
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x ^ flip:
            keys = keys << 1 | row >> bit & 1
    return keys


def orderings(rows: np.ndarray, count: int, directions: int, bits: int, seed: int = 0) -> np.ndarray:
    """Hilbert keys of unit vectors in ``count`` orderings, one column each."""
    random = np.random.default_rng(seed)
    keys = []
    for _ in range(count):
        projected = rows @ random.standard_normal((rows.shape[1], directions))  # each about standard normal
        cells = (projected + 4 + random.random(directions)) * (1 << bits) / 9
        keys.append(hilbert_keys(np.clip(cells, 0, (1 << bits) - 1).astype("i8"), bits))
    return np.stack(keys, 1)


def _lists(rows: np.ndarray) -> pa.Array:
    """A table of numbers as an array of equally long lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as a table of numbers."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.empty((0, 0), "i8")


def _nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows nearest to each query, ties to smaller ids: queries, ids and cosines."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    score = np.round(queries @ rows.T, 12)  # products of equal vectors may differ in the last digits
    score[query_ids[:, None] == ids] = -2
    least = -np.partition(-score, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    at, to = np.nonzero((score >= least[:, None]) & (score > -2))
    best = np.lexsort((to, -score[at, to], at))
    at, to = at[best], to[best]
    first = np.arange(len(at)) - np.searchsorted(at, at) < k
    at, to = at[first], to[first]
    return query_ids[at], ids[to], (queries[at] * rows[to]).sum(1)


class Index(NamedTuple):
    """Vectors dealt to key ranges, and what this was measured to give on a sample of queries."""

    rows: DataFrame  #: ``id``, ``vector``, ``query`` and the range in each ordering, ``ranges``
    width: int
    recall: float  #: share of the true neighbours that lie in the ranges a query meets
    met: float  #: vectors that a query is compared with, over all orderings, as a share of the table


def _windows(edges: np.ndarray, fine: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Share of all vectors in each of ``ranges`` and the ranges beside it. ``fine`` are quantiles."""
    edges = np.concatenate([[-np.inf] * 2, edges, [np.inf] * 2])
    low, high = np.searchsorted(fine, edges[ranges]), np.searchsorted(fine, edges[ranges + 3])
    return (high - low + np.isinf(edges[ranges + 3])) / (len(fine) + 1)


def fitted(fine: np.ndarray, asked: np.ndarray, found: np.ndarray, recall: float) -> tuple[list[np.ndarray], float, float]:
    """The orderings and ranges that compare least among those that reach ``recall``.

    ``fine`` holds each ordering's quantiles (one row each), ``asked`` the keys of sampled
    queries and ``found`` those of a true neighbour of each. Returns where the ranges of each
    ordering in use begin, the recall and the share of vectors met. If no choice reaches
    ``recall``, the one with the highest is taken.
    """
    choices, step = [], 1
    while (fine.shape[1] + 1) // step >= 4:
        cuts = [np.unique(row[step - 1::step]) for row in fine]
        hit, met = np.zeros(len(asked), bool), 0.0
        for i, edges in enumerate(cuts):
            own, other = (np.searchsorted(edges, keys[:, i], "right") for keys in (asked, found))
            hit |= abs(own - other) <= 1
            met += _windows(edges, fine[i], own).mean()
            choices.append((min(hit.mean(), recall), -met, hit.mean(), cuts[:i + 1]))
        step *= 2
    _, met, reached, cuts = max(choices, key=lambda c: c[:2])
    return cuts, float(reached), float(-met)


def build_index(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", recall: float = 0.96,
                count: int = 8, directions: int = 5, bits: int = 8, least: int = 64, most: int = 4096, sample: int = 512) -> Index:
    """Order all vectors along Hilbert curves and cut the orders into ranges that suit the data.

    For up to ``sample`` of the queries the true neighbours are found by comparing them with
    every vector. The index then takes the ranges, and as many of the ``count`` orderings, that
    reach ``recall`` on them with the fewest comparisons: clustered vectors get many narrow
    ranges, vectors without structure few wide ones. A range holds ``least`` vectors or more,
    and an ordering has ``most`` ranges at most.
    """
    own = vectors.where(usable(vector) & F.col(key).isNotNull())
    own = own.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    total, width = own.agg(F.count("*"), F.max(F.size("vector"))).first()

    @F.arrow_udf("array<long>")
    def keys(batch: pa.Array) -> pa.Array:
        return _lists(orderings(widened(matrix(batch), width), count, directions, bits))

    own = keep(own.withColumn("keys", keys("vector")), "orderings")
    asked = own.where("query").orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "vector", "keys").toArrow()
    finest = min(most, 1 << max(0, (total // least).bit_length() - 1))
    if finest < 4 or not len(asked):
        return Index(own.select("id", "vector", "query", F.array(F.lit(0)).alias("ranges")), width or 0, 1.0, 1.0)

    queries, query_ids = widened(matrix(asked["vector"].combine_chunks()), width), asked["id"].to_numpy()

    def true_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            query, near, score = _nearest(queries, query_ids, widened(matrix(batch["vector"]), width), ids, k)
            order = np.argsort(ids, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(score), batch["keys"].take(pa.array(order[np.searchsorted(ids[order], near)]))], ["query_id", "score", "keys"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "keys")
    near = own.select("id", "vector", "keys").mapInArrow(true_neighbours, "query_id long, score double, keys array<long>")
    near = near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "keys").toArrow()
    if not len(near):
        return Index(own.select("id", "vector", "query", F.array(F.lit(0)).alias("ranges")), width, 1.0, 1.0)

    one = own.select(*(F.col("keys")[i].alias(f"k{i}") for i in range(count)))
    fine = np.array(one.approxQuantile(one.columns, [i / finest for i in range(1, finest)], 1 / (4 * finest)))
    places = {i: row for i, row in zip(query_ids.tolist(), _rows(asked["keys"]))}
    cuts, reached, met = fitted(fine, np.array([places[q] for q in near["query_id"].to_pylist()]), _rows(near["keys"]), recall)

    @F.arrow_udf("array<long>")
    def ranges(batch: pa.Array) -> pa.Array:
        places = _rows(batch)
        return _lists(np.stack([np.searchsorted(edges, places[:, i], "right") for i, edges in enumerate(cuts)], 1))

    return Index(own.select("id", "vector", "query", ranges("keys").alias("ranges")), width, reached, met)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors, by cosine, of every vector for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's key and ``score``, ties to smaller
    keys. A vector that is null, zero or holds a null or non-finite component takes no part, nor
    one without a key; rows with equal keys aren't neighbours of each other.
    """
    return search(build_index(vectors, is_query, k, key, vector), k, key)


def search(index: Index, k: int = 5, key: str = "vec_id") -> DataFrame:
    """The ``k`` nearest vectors that each query of an index meets, as :func:`nearest` returns them."""
    width = index.width
    placed = index.rows.select("id", "query", "vector", F.posexplode("ranges").alias("ordering", "range"))

    # A range is compared in blocks: its vectors and the queries that come to it are both split.
    coming = placed.where("query").withColumn("range", F.explode(F.array(*(F.col("range") + i for i in (-1, 0, 1)))))
    blocks = (placed.groupBy("ordering", "range").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
              .join(coming.groupBy("ordering", "range").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), ["ordering", "range"]))
    blocks = F.broadcast(blocks)  # one row for each ordering and range

    def sides(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, beside every block of the other."""
        rows = rows.join(blocks, ["ordering", "range"]).withColumn(own[:-1], F.pmod(F.xxhash64("id"), own))
        rows = rows.withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select("ordering", "range", "block", "query_block", "id", "vector", "query")

    base = sides(placed.withColumn("query", F.lit(False)), "blocks", "query_blocks")
    asked = sides(coming, "query_blocks", "blocks")

    def compare(group: pa.Table) -> pa.Table:
        rows = widened(matrix(group["vector"].combine_chunks()), width)
        ids, query = group["id"].to_numpy(), group["query"].to_numpy()
        found = _nearest(rows[query], ids[query], rows[~query], ids[~query], k) if query.any() and not query.all() else ([], [], [])
        return pa.table({n: pa.array(v, t) for n, v, t in zip(("query_id", "id", "score"), found, (pa.int64(), pa.int64(), pa.float64()))})

    found = base.union(asked).groupBy("ordering", "range", "block", "query_block").applyInArrow(compare, "query_id long, id long, score double")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return found.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
