"""Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Rows are leaves of one tree for each group; the groups' roots are the leaves of a top tree.
A parent keeps a copy of its hash state from before each child. To test a changed leaf, the
state before it is resumed with the new digest and the siblings to its right; what stands to
its left is never hashed again. Trees are built in blocks of consecutive nodes, so a group of
any size spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake.llm.tables import keep

#: Children of a parent.
WIDTH = 3
#: Digests to the left and right of a node on each level on the way to the root.
PATH = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))
_PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Slot:
    """A child's place: the hash state of its parent before it, and the siblings beside it."""

    __slots__ = ("state", "left", "right")

    def __init__(self, left: str, right: str, state=None):
        self.state, self.left, self.right = state or sha256(left.encode()), left, right

    def fold(self, digest: str) -> str:
        """The parent's digest with ``digest`` in this place."""
        state = self.state.copy()
        state.update((digest + self.right).encode())
        return state.hexdigest()


class Parent:
    """A node that keeps its hash state from before each child."""

    def __init__(self, children: Sequence[str]):
        state, self.slots = sha256(), []
        for i, child in enumerate(children):
            self.slots.append(Slot("".join(children[:i]), "".join(children[i + 1:]), state.copy()))
            state.update(child.encode())
        self.digest = state.hexdigest()


class Block:
    """The tree over at most ``WIDTH ** most`` consecutive nodes. ``total`` counts the nodes of the whole
    tree on their level: a block of a larger tree rises all levels, a tree of its own up to one node."""

    def __init__(self, digests: list[str], total: int, most: int):
        self.levels: list[list[Parent]] = []
        while len(self.levels) < most and (len(digests) > 1 or total > WIDTH ** most):
            self.levels.append([Parent(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)])
            digests = [parent.digest for parent in self.levels[-1]]
        self.digest = digests[0]

    def way_up(self, place: int) -> list[Slot]:
        """Places to fold through from a node to the block's digest."""
        return [level[place // WIDTH ** (n + 1)].slots[place // WIDTH ** n % WIDTH] for n, level in enumerate(self.levels)]


def _places(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows with their ``position`` in the group of ``keys`` and the group's ``total``.

    Ranges of rows are numbered apart, so a large group is no single task's work.
    """
    parts = keep(rows.repartitionByRange(*keys, *order).withColumn("part", F.spark_partition_id()), "ranges")
    sizes = parts.groupBy(*keys, "part").agg(F.count("*").alias("size"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(group).alias("total"))
    rank = F.row_number().over(Window.partitionBy(*keys, "part").orderBy(*order))
    return parts.join(sizes, [*keys, "part"]).withColumn("position", F.col("before") + rank - 1).drop("part", "before")


def _in_blocks(nodes: DataFrame, keys: list[str], levels: int):
    return nodes.groupBy(*keys, F.floor(F.col("position") / WIDTH ** levels).alias("block"))


def _tables(nodes: DataFrame, keys: list[str], levels: int) -> list[DataFrame]:
    """``nodes`` and the tables of block digests above them; the last has one row for each tree."""
    schema = T.StructType([nodes.schema[k] for k in keys]).add("position", "long").add("total", "long").add("digest", "string")
    size = WIDTH ** levels

    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        first, total = rows["position"][0].as_py(), rows["total"][0].as_py()
        digest = Block(rows["digest"].to_pylist(), total, levels).digest
        own = {"position": [first // size], "total": [-(-total // size)], "digest": [digest]}
        return pa.table({**{k: rows[k].slice(0, 1) for k in keys}, **own})

    tables, largest = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while len(tables) == 1 or largest > 1:
        lowest = tables[-1].select(*schema.names)
        tables.append(keep(_in_blocks(lowest, keys, levels).applyInArrow(root, schema), "tree-blocks"))
        largest = -(-largest // size)
    return tables


def _ways(nodes: DataFrame, keys: list[str], above: DataFrame, levels: int) -> DataFrame:
    """Nodes with their ``path`` to the root, given those of the blocks they lie in, and with
    ``folded_root`` if they have a ``replacement``. Further columns of ``above`` are passed on."""
    passed = [f for f in above.schema if f.name not in {*keys, "position", "path"}]
    folds = "replacement" in nodes.columns
    schema = T.StructType([*nodes.schema, *passed]).add("path", PATH)
    schema = schema.add("folded_root", "string") if folds else schema

    def way(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, n = rows.sort_by("position"), rows.num_rows
        tree = Block(rows["digest"].to_pylist(), rows["total"][0].as_py(), levels)
        further = [Slot(**step) for step in block["path"][0].as_py()]
        ways = [tree.way_up(i) + further for i in range(n)]
        for f in passed:
            rows = rows.append_column(f.name, pa.array([block[f.name][0].as_py()] * n, block[f.name].type))
        rows = rows.append_column("path", pa.array([[{"left": s.left, "right": s.right} for s in w] for w in ways], _PATH_TYPE))
        if folds:
            rows = rows.append_column("folded_root", pa.array([reduce(lambda d, s: s.fold(d), w, r) for w, r in zip(ways, rows["replacement"].to_pylist())]))
        return rows

    return _in_blocks(nodes, keys, levels).cogroup(above.groupBy(*keys, "position")).applyInArrow(way, schema)


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, replacement: Column, levels: int = 7) -> DataFrame:
    """Proof of every row and the digest that a changed row would lead to.

    Leaves stand in ascending ``order`` within their ``group`` (null is a group of its own and
    comes first), groups in the order of their UTF-8 bytes. Rows that share an order stand by
    their digests. Every ``WIDTH`` consecutive nodes become the digest of their joined digests,
    the last run with fewer, until one is left. Returns ``group``, ``order``, ``leaf``,
    ``subroot`` (of the group), ``root``, ``proof`` (digests beside the leaf's way to the root,
    level by level) and ``folded_root``: the root recomputed from ``replacement`` and the proof.
    One task builds ``levels`` levels over a run of nodes at a time. Other columns are ignored. An empty table has no root and gives no rows.
    """
    keys = ["named", "group"]
    name = F.col(group).cast("string")
    leaves = keep(rows.select(name.isNotNull().alias("named"), F.coalesce(name, F.lit("")).alias("group"), F.col(order).alias("order"),
                              leaf.alias("digest"), replacement.alias("replacement")), "leaves")
    # Equal rows may stand in any order, but many of them must not fall into one range.
    leaves = leaves.withColumn("row", F.monotonically_increasing_id())
    trees = _tables(keep(_places(leaves, keys, ["order", "digest", "row"]).drop("row"), "placed-leaves"), keys, levels)
    top = _tables(keep(_places(trees.pop().select(*keys, "digest"), [], keys), "groups"), [], levels)

    above = top.pop().select("position", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    for nodes in reversed(top[1:]):
        above = _ways(nodes, [], above, levels).select("position", "root", "path")
    above = _ways(top[0], [], above, levels).withColumn("position", F.lit(0).cast("long")).withColumnRenamed("digest", "subroot")
    for nodes in reversed(trees[1:]):
        above = _ways(nodes, keys, above.select(*keys, "position", "subroot", "root", "path"), levels)
    found = _ways(trees[0], keys, above.select(*keys, "position", "subroot", "root", "path"), levels)
    sides = F.flatten(F.transform("path", lambda step: F.array(step["left"], step["right"])))
    return found.select(F.when(F.col("named"), F.col("group")).alias(group), F.col("order").alias(order), F.col("digest").alias("leaf"),
                        "subroot", "root", F.array_join(sides, "").alias("proof"), "folded_root")
