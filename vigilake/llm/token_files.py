"""Token files: ids packed to the fewest bits that hold the vocabulary.

A file holds blocks of packed ids, then an index with the place of every block and the last
token and id of every document, then the index's length (8 bytes). Ids stand at fixed width,
so numpy unpacks a block at once and any range of tokens is found from the block index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.tables import keep, scratch_path, slices
from vigilake.llm.word_tokens import word_tokens

BLOCK = 1 << 16
#: Stands in the index for a document without a key.
NO_KEY = -1 << 63
_DIRECT = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, lowest bit first, filled up to whole bytes."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    if bits in _DIRECT:
        return ids.astype(_DIRECT[bits]).tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype="u4") & 1).astype("u1"), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    if bits in _DIRECT:
        return np.frombuffer(data, _DIRECT[bits], count).astype("<u4")
    ones = np.unpackbits(np.frombuffer(data, "u1"), count=count * bits, bitorder="little").reshape(count, bits)
    return (ones.astype("<u4") << np.arange(bits, dtype="u4")).sum(1, dtype="<u4")


def id_bits(tokenizer_json: bytes, *more: int) -> int:
    """The fewest bits that hold every id of a vocabulary, and ``more`` ids."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(tokenizer_json.decode()).get_vocab_size() - 1, *more).bit_length()


class TokenWriter:
    """Writes documents, one after another, to an open binary file."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.waiting: list[np.ndarray] = []
        self.held = self.tokens = 0
        self.blocks, self.keys, self.ends = [0], [], []

    def add(self, key: int, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        self.keys.append(key)
        self.ends.append(self.tokens)
        if self.held >= 16 * BLOCK:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        for at in range(0, count, BLOCK):
            data = pack(ids[at:min(at + BLOCK, count)], self.bits)
            self.out.write(data)
            self.blocks.append(self.blocks[-1] + len(data))
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def finish(self) -> None:
        self._flush(self.held)
        index = BytesIO()
        np.savez(index, bits=self.bits, blocks=np.array(self.blocks, "<i8"), keys=np.array(self.keys, "<i8"),
                 ends=np.array(self.ends, "<i8"))
        self.out.write(index.getvalue())
        self.out.write(len(index.getvalue()).to_bytes(8, "little"))


class TokenReader:
    """Random access to the tokens and documents of one file."""

    def __init__(self, file):
        self.file, size = file, file.size()
        length = int.from_bytes(file.read_at(8, size - 8), "little")
        index = np.load(BytesIO(file.read_at(length, size - 8 - length)))
        self.bits, self.blocks, self.keys, self.ends = int(index["bits"]), index["blocks"], index["keys"], index["ends"]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file; only the blocks that hold them are read."""
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        data = self.file.read_at(int(self.blocks[last] - self.blocks[first]), int(self.blocks[first]))
        count = min(last * BLOCK, int(self.ends[-1])) - first * BLOCK
        return unpack(data, self.bits, count)[start - first * BLOCK:end - first * BLOCK]

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Keys, last tokens and ids of runs of documents of about a few blocks each."""
        at = 0
        while at < len(self.keys):
            start = int(self.ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(self.ends, start + 8 * BLOCK, side="right")))
            yield self.keys[at:to], self.ends[at:to], self.tokens(start, int(self.ends[to - 1]))
            at = to


def write_token_files(docs: DataFrame, tokenizer_json: bytes, end_id: int, folder: str | None = None,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending order of ``key``, one file for each task.

    ``end_id`` closes every document; a null or empty text is just that id. Documents with
    equal keys stay side by side in any order, those without a key come first. ``folder`` is a
    new one in the shared folder by default. Each file appears under its name only when it is
    whole, so a task that is run again leaves the same file. Returns a row for each file:
    ``file``, ``path``, ``documents``, ``tokens``, in the order of their numbers.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    bits = id_bits(tokenizer_json, end_id)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = word_tokens(shared.value), TaskContext.get().partitionId()
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        path, partial = f"{root}/{number:07}.tokens", f"{root}/{number:07}.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(partial) as out:
            writer = TokenWriter(out, bits)
            for batch in batches:
                for part in slices(batch, "text"):
                    for k, t in zip(part["key"].to_pylist(), part["text"].to_pylist()):
                        writer.add(NO_KEY if k is None else k, np.frombuffer(words.ids(t) + end, "<u4"))
            writer.finish()
        fs.move(partial, path)
        yield pa.RecordBatch.from_pydict({"file": [number], "path": [f"{folder}/{number:07}.tokens"],
                                          "documents": [len(writer.keys)], "tokens": [writer.tokens]})

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    return keep(ordered.mapInArrow(write, "file long, path string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents of written files: ``key``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("path", before.alias("before"))  # a row for each file, not for each document

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                fs, name = FileSystem.from_uri(path)
                with fs.open_input_file(name) as file:
                    for keys, ends, ids in TokenReader(file).documents():
                        counts = np.diff(ends, prepend=ends[-1] - len(ids))
                        places = np.concatenate([[0], np.cumsum(counts)]).astype("<i4") * 4
                        packed = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(places), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, mask=keys == NO_KEY), pa.array(first + ends - counts), pa.array(counts), packed],
                            [key, "start", "n_tokens", "ids"])

    return (files.repartition(max(1, files.count()), "path")
            .mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary"))
