"""Jaccard similarity join of documents on word n-grams.

N-grams are ordered from rare to common. Two sets that are similar enough share an n-gram
within a short prefix of that order, so only documents that meet there are compared, after
filters on their sizes, on the place of the shared n-gram and on what can follow it.

Equal sets are one set throughout. Groups of near copies, whose members all meet each other,
are linked first through their smallest and their plainest member; after that only documents that
are not yet in one component are compared. So no group is expanded into all its pairs, and
still every two documents that are similar end up in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.components import components
from vigilake.llm.tables import keep, kept_meanwhile, return_memory, slices
from vigilake.sources.broadcast import bounded_broadcast

#: Cells in which documents with an n-gram are counted; their number doesn't grow with the corpus.
CELLS, PER_ROW = 1 << 20, 1 << 12
#: Bytes of text that a task hashes at a time; one longer text stands alone.
HASHED_BYTES = 1 << 19
#: Parts of the hash space whose n-grams are counted for each set, a power of two.
PARTS = 128
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct n-grams of ``words`` words.

    Words are runs of anything but space, tab, line ends, vertical tab and form feed, with A-Z
    in lower case. A text with fewer words has its whole sequence as one n-gram; one without
    words, or null, has none.
    """
    texts = pa.array(["" if t is None else t for t in texts.to_pylist()], pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], "i8")[:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[:ends[-1]]
    if not len(data):
        return [np.empty(0, "u8")] * len(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inner = ~((data == 32) | (data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    first = np.flatnonzero(inner & (edge[:-1] | ~np.concatenate([[False], inner[:-1]])))
    last = np.flatnonzero(inner & (edge[1:] | ~np.concatenate([inner[1:], [False]]))) + 1
    # A word's hash: its bytes as a polynomial, from differences of running sums over the data.
    powers = np.cumprod(np.full(len(data), _BASE, "u8"))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(powers * (data + np.uint64(1)), dtype="u8")])
    inverse = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), "u8"))
    hashes = _mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype("u8"))
    at, sets = np.searchsorted(first, ends), []
    factors = [np.uint64(pow(_BASE, 2 * i + 3, 1 << 64)) for i in range(words)]
    grams = np.zeros(max(0, len(hashes) - words + 1), "u8")
    for i, factor in enumerate(factors):
        grams += hashes[i:len(grams) + i] * factor
    grams = _mix(grams)
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(grams[start:end - words + 1]))
        else:
            own = hashes[start:end]
            sets.append(_mix((own * np.array(factors[:len(own)], "u8")).sum(keepdims=True, dtype="u8") + np.uint64(len(own))) if len(own) else own)
    return sets


def _sets_by_slice(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of rows with the n-gram sets of their texts. Hashing takes about 40 bytes of memory for
    each byte of text, so only a little text is hashed at a time."""
    for part in slices(batch, "text", HASHED_BYTES):
        yield part, ngram_sets(part["text"], words)


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype("i8")


def _counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have an n-gram of each cell, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, "<i8")
        for batch in batches:
            for _, sets in _sets_by_slice(batch, words):
                total += np.bincount(_cell(np.concatenate(sets)), minlength=CELLS)
        rows = [row.tobytes() for row in total.reshape(-1, PER_ROW)]
        yield pa.RecordBatch.from_pydict({"row": list(range(len(rows))), "task": [TaskContext.get().partitionId()] * len(rows), "counts": rows})
        return_memory()

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c.as_py(), "<i8") for c in group["counts"]], 0)
        return pa.table({"row": group["row"][:1], "task": group["task"][:1], "counts": [total.tobytes()]})

    schema = "row long, task long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema)
    for tasks in (1 << 8, 1 << 62):  # first the tables of 256 tasks each, then these sums
        rows = rows.groupBy("row", F.floor(F.col("task") / tasks)).applyInArrow(add, schema)
    found = dict(rows.select("row", "counts").collect())
    return np.concatenate([np.frombuffer(found.get(r, bytes(8 * PER_ROW)), "<i8") for r in range(CELLS // PER_ROW)])


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document its set's size ``n``, the set's ``mark`` and its rarest n-grams."""
    counts = docs.sparkSession.sparkContext.broadcast(_counts(docs, words))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets_by_slice(batch, words):
                sizes = np.array([len(s) for s in sets])
                prefixes = [s[np.lexsort((s, counts.value[_cell(s)]))[:len(s) + 1 + -percent * len(s) // 100]].view("i8") for s in sets]
                marks = [(s.sum(dtype="u8").tobytes() + np.bitwise_xor.reduce(_mix(s + np.uint64(1))).tobytes()) if len(s) else None for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes)))], ["id", "n", "mark", "prefix"])
        return_memory()

    return docs.mapInArrow(rarest, "id long, n long, mark binary, prefix array<long>")


def _whole_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The whole sets of some documents, and how many n-grams each has in every ``PARTS``-th
    part of the hash space."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets_by_slice(batch, words):
                parts = [np.bincount((s >> np.uint64(64 - PARTS.bit_length() + 1)).astype("i8"), minlength=PARTS).astype("<u4") for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([p.tobytes() for p in parts], pa.binary())],
                    ["id", "grams", "parts"])
        return_memory()

    return docs.join(bounded_broadcast(ids), "id", "left_semi").mapInArrow(grams, "id long, grams binary, parts binary")


def needed(x: Column, y: Column, percent: int) -> Column:
    """N-grams that sets of two sizes must have in common to be similar."""
    return F.ceil(percent * (x + y) / (100 + percent))


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two sets that share an n-gram can be similar, by their sizes and by what can
    follow that n-gram in both. For similar sets this holds at the first one that they share."""
    need = needed(F.col(f"{x}.n"), F.col(f"{y}.n"), percent)
    follow = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
    return (F.least(f"{x}.n", f"{y}.n") >= need) & (follow >= need)


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar; each is compared once.

    Counts by part of the hash space bound what two sets can have in common. They are small,
    so most unlike pairs go before whole sets are brought together.
    """
    pairs = keep(pairs, "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    @F.arrow_udf("boolean")
    def may_reach(x: pa.Array, y: pa.Array) -> pa.Array:
        both = ((np.frombuffer(p.as_py(), "<u4"), np.frombuffer(q.as_py(), "<u4")) for p, q in zip(x, y))
        return pa.array([(100 + percent) * int(np.minimum(p, q).sum()) >= percent * int(p.sum() + q.sum()) for p, q in both], pa.bool_())

    @F.arrow_udf("boolean")
    def reaches(x: pa.Array, y: pa.Array) -> pa.Array:
        both = ((np.frombuffer(p.as_py(), "u8"), np.frombuffer(q.as_py(), "u8")) for p, q in zip(x, y))
        return pa.array([(100 + percent) * len(np.intersect1d(p, q, assume_unique=True)) >= percent * (len(p) + len(q)) for p, q in both], pa.bool_())

    with kept_meanwhile(_whole_sets(docs, ids, words), "ngram-sets") as sets:
        for column, test in (("parts", may_reach), ("grams", reaches)):
            x, y = (sets.select(F.col("id").alias(k), F.col(column).alias(f"of_{k}")) for k in "ab")
            pairs = keep(pairs.join(x, "a").join(y, "b").where(test("of_a", "of_b")).drop("of_a", "of_b"), "similar")
    return pairs


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    Returns for each document ``key``, ``n_shingles`` (size of its set) and ``component_id``
    (the smallest key reachable by links, its own included). Null and empty texts link with
    nothing. Rows with equal keys are one document with several texts. Rows without a key
    get no component. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marked = keep(_prefixes(docs, words, percent), "ngram-prefixes")
    equal = marked.where("id is not null and n > 0").groupBy("mark", "n").agg(F.min("id").alias("set"))
    first = marked.join(equal.select(F.col("set").alias("id"), "mark", "n"), ["id", "mark", "n"], "left_semi")
    places = first.select(F.col("id").alias("set"), "n", F.posexplode("prefix").alias("place", "gram"))
    ends = places.groupBy("gram").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high")
    met = keep(places.join(ends.select("gram").hint("shuffle_hash"), "gram"), "shared-ngrams")

    # Links to two sets that have the n-gram join most groups of near copies: the smallest one, and
    # the one with the fewest rarer n-grams. What a copy has of its own is rare, so the latter is
    # the text that the others were made from, or the closest to it.
    own = F.struct("set", "n", "place")
    ends = met.groupBy("gram").agg(F.min(own).alias("low"), F.min_by(own, F.struct("place", "set")).alias("plain"))
    stars = met.join(ends, "gram").select(own.alias("x"), F.explode(F.array("low", "plain")).alias("y"))
    stars = stars.where((F.col("x.set") != F.col("y.set")) & _possible("x", "y", percent))
    stars = stars.select(F.greatest("x.set", "y.set").alias("a"), F.least("x.set", "y.set").alias("b")).distinct()
    found = components(_verified(docs, stars, words, percent))

    # What is left: documents that share a prefix n-gram but are in different components. Those
    # of an n-gram's largest component are compared with the others only.
    met = met.select("gram", "set", "n", "place").join(found.withColumnRenamed("id", "set"), "set", "left")
    met = keep(met.withColumn("component", F.coalesce("component", "set")), "shared-ngrams")
    largest = met.groupBy("gram", "component").count().groupBy("gram").agg(
        F.max_by("component", "count").alias("largest"), F.count("*").alias("components")).where("components > 1").drop("components")
    x = met.join(largest, "gram").where("component != largest").alias("x")
    y = met.alias("y")
    pairs = x.join(y, "gram").where(
        (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("largest")) | (F.col("x.set") < F.col("y.set")))
        & _possible("x", "y", percent))
    pairs = pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b"), F.col("x.component").alias("from"), F.col("y.component").alias("to")).distinct()
    joined = components(_verified(docs, pairs, words, percent), "from", "to").select(F.col("id").alias("component"), F.col("component").alias("joined"))
    whole = met.select("set", "component").distinct().join(joined, "component", "left").select("set", F.coalesce("joined", "component").alias("component"))

    members = marked.select("id", "n", "mark").join(equal, ["mark", "n"], "left").join(whole, "set", "left")
    return members.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "set", "id").alias("component_id"))
