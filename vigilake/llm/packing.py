"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Which pieces share a sequence depends only on their lengths, and there are no more different
lengths than the capacity. So the plan is made from the number of pieces of each length: it
places runs of equal pieces into runs of equal sequences, and its size does not grow with the
corpus. Spark then numbers the pieces of each length and looks up every piece's place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.tables import keep, return_memory, slices
from vigilake.llm.token_files import id_bits, unpack
from vigilake.llm.token_files import pack as packed
from vigilake.llm.word_tokens import word_tokens


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Pieces longer than a third of the capacity come first: no sequence holds three of them,
    so each of the longest takes the longest partner that still fits beside it. Shorter
    pieces then go, longest first, to the sequence with the least room that takes them.

    Returns rows (length, first piece, first sequence, pieces per sequence, offset), sorted:
    from its first piece on, a length's pieces fill sequences in turn from that offset.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    rows: list[tuple[int, int, int, int, int]] = []
    done = dict.fromkeys(left, 0)
    room: dict[int, list[tuple[int, int]]] = {}  # by free tokens: runs of (first sequence, sequences)
    gaps: list[int] = []
    sequences = 0

    def place(length: int, number: int, first: int, each: int, offset: int) -> None:
        rows.append((length, done[length], first, each, offset))
        done[length] += number
        left[length] -= number

    def free(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in room:
                room[gap] = []
                insort(gaps, gap)
            room[gap].append((first, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner is None:
            number = left[longest]
            place(longest, number, sequences, 1, 0)
        elif partner == longest:
            number = left[longest] // 2
            if number:
                place(longest, 2 * number, sequences, 2, 0)
                free(capacity - 2 * longest, sequences, number)
                sequences += number
            if left[longest]:  # the odd one takes the next shorter partner, if there is one
                large.pop()
                partner = large[-1] if large else None
                place(longest, 1, sequences, 1, 0)
                if partner is not None:
                    place(partner, 1, sequences, 1, longest)
                free(capacity - longest - (partner or 0), sequences, 1)
                sequences += 1
            large = [n for n in large if left[n]]
            continue
        else:
            number = min(left[longest], left[partner])
            place(longest, number, sequences, 1, 0)
            place(partner, number, sequences, 1, longest)
        free(capacity - longest - (partner or 0), sequences, number)
        sequences += number
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                free(capacity, sequences, -(-left[length] // each))
                sequences += -(-left[length] // each)
                continue
            gap = gaps[at]
            first, number = room[gap].pop()
            if not room[gap]:
                del room[gap], gaps[at]
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                place(length, full * each, first, each, capacity - gap)
                free(gap - each * length, first, full)
            rest = left[length] if full < number else 0
            if rest:  # fewer than fill one more sequence
                place(length, rest, first + full, rest, capacity - gap)
                free(gap - rest * length, first + full, 1)
            free(gap, first + full + bool(rest), number - full - bool(rest))
    return np.array(sorted(rows), "<i8").reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_json: bytes, end_id: int, capacity: int, bits: int = 32,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and cut those over ``capacity`` tokens.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids`` (at ``bits`` bits each), and ``task`` and ``nth``, which number the
    pieces of each length within a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = word_tokens(shared.value), [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for k, t in zip(part["key"].to_pylist(), part["text"].to_pylist()):
                    ids = words.ids(t) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        length = len(own) // 4
                        own = own if bits == 32 else packed(np.frombuffer(own, "<u4"), bits)
                        rows.append((k, piece, at // 4, length, own, task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
                    [key, "piece", "start", "length", "ids", "task", "nth"])
        words.clear()  # the process may go on with other work
        return_memory()

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"`{key}` long, piece int, start long, length long, ids binary, task long, nth long")


def pack(docs: DataFrame, tokenizer_json: bytes, end_id: int, capacity: int = 4096,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    A null or empty text is just its ``end_id``. Rows with equal keys are separate documents.
    Only documents over the capacity are cut. Returns the columns of :func:`token_pieces`
    up to ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, the piece's place there; the pieces of a
    sequence follow each other without a gap from 0.
    """
    bits = id_bits(tokenizer_json, end_id)  # ids are written and shuffled once, so they are packed
    pieces = keep(token_pieces(docs, tokenizer_json, end_id, capacity, bits, key, text), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    by_task = keep(by_task.withColumn("before", F.coalesce(before, F.lit(0))), "piece-counts")
    lengths = {r["length"]: r["pieces"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(plan(lengths, capacity))  # a few rows for each length

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        size, n, rows = np.asarray(length), np.asarray(number), places.value
        most = int(rows[:, 1].max(initial=0)) + int(n.max(initial=0)) + 1
        row = rows[np.searchsorted(rows[:, 0] * most + rows[:, 1], size * most + n, side="right") - 1]
        turn, slot = np.divmod(n - row[:, 1], np.maximum(row[:, 3], 1))
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + turn), pa.array(row[:, 4] + slot * size)], ["sequence_id", "offset"])

    @F.arrow_udf("binary")
    def unpacked(ids: pa.Array, length: pa.Array) -> pa.Array:
        return pa.array((unpack(i.as_py(), bits, n.as_py()).tobytes() for i, n in zip(ids, length)), pa.binary())

    placed = pieces.join(by_task.drop("pieces").hint("shuffle_hash"), ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(key, "piece", "start", "length", unpacked("ids", "length").alias("ids"), "place.sequence_id", "place.offset")
