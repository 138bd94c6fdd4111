"""Token-id files with bit-plane shuffling.

A table of token ids is a folder of Parquet files. Each row holds a run of whole
documents as blocks of ``BLOCK_IDS`` ids. A block is stored transposed: one bit
plane for each bit of its largest id, compressed with zstandard. The other columns
are the index: the shard, the row's first id in the shard, the block sizes, and the
documents with their id counts. High planes are nearly constant and shrink to
almost nothing, and a reader finds any document without decoding what is before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.config import scratch_folder
from racelake.llm.vocab import WordTokens
from racelake.llm.words import Texts, running, slices

BLOCK_IDS = 1 << 16
ROW_IDS = 1 << 18
JOINED = 64

SCHEMA = ("shard int, first long, n_ids long, block_sizes array<int>, planes array<array<binary>>, "
          "doc_ids array<long>, doc_sizes array<long>")


def to_planes(ids: np.ndarray, pack: zstandard.ZstdCompressor) -> list[bytes]:
    """The compressed bit planes of a block, lowest bit first."""
    bits = int(ids.max()).bit_length() if len(ids) else 0
    return [pack.compress(np.packbits((ids & np.uint32(1 << bit)) != 0).tobytes()) for bit in range(bits)]


def from_planes(planes: list[bytes], size: int, unpack: zstandard.ZstdDecompressor) -> np.ndarray:
    ids = np.zeros(size, np.uint32)
    for bit, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(unpack.decompress(plane), np.uint8), count=size).astype(np.uint32) << bit
    return ids


def _solid(data: np.ndarray) -> np.ndarray:
    """Bytes that surely start a character other than white space."""
    return (data > 32) & (data < 127) | (data >= 0xC3) & (data <= 0xE0)


def pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where a byte-level BPE never joins characters, whatever stands around.

    Its split pattern always ends a match before a single space or line feed that a
    visible character follows, and after such a line feed. Special tokens, which begin with
    ``<|``, end the text before them, so there is no cut right before one.
    """
    data = texts.data
    follows = np.zeros(len(data) + 1, bool)
    follows[: max(0, len(data) - 1)] = _solid(data[1:])
    follows[: max(0, len(data) - 2)] &= (data[1:-1] != 60) | (data[2:] != 124)
    follows[texts.offsets[1:] - 1] = False  # what follows is another text
    follows = follows[: len(data)]
    breaks = (data == 10) & follows
    marks = np.zeros(len(data) + 1, bool)
    marks[: len(data)] = breaks | (data == 32) & follows
    marks[1:] |= breaks
    marks[texts.offsets] = True
    marks[-1] = False
    starts = np.flatnonzero(marks)
    return starts, np.append(starts[1:], len(data)).astype(np.int64)


@cache
def _tokens(path: str) -> WordTokens:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    sizes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, at in tokenizer.get_vocab().items():
        sizes[at] = len(token)  # a byte-level vocabulary writes each byte as one character

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # words that start with a space and end visibly keep their tokens when joined, which saves most of the call's cost
        plain = np.array([len(w) > 1 and w[0] == 32 and 32 < w[1] < 127 and 32 < w[-1] < 127 for w in words], bool)
        order, n = np.argsort(~plain, kind="stable"), int(plain.sum())
        ordered = [words[i] for i in order.tolist()]
        texts = [b"".join(ordered[i : min(i + JOINED, n)]).decode() for i in range(0, n, JOINED)]
        found = [e.ids for e in tokenizer.encode_batch_fast([*texts, *(w.decode() for w in ordered[n:])], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        # the tokens of the joined words end where the bytes of each word do
        joined = ids[: sum(map(len, found[: len(texts)]))]
        ends = np.searchsorted(np.cumsum(sizes[joined]), np.cumsum([len(w) for w in ordered[:n]], dtype=np.int64)) + 1
        counts = np.concatenate([np.diff(ends, prepend=0), [len(f) for f in found[len(texts) :]]]).astype(np.int64)
        back = np.argsort(order)
        starts, counts = running(counts)[back], counts[back]
        at = running(counts)
        return ids[np.repeat(starts - at[:-1], counts) + np.arange(at[-1])], counts

    return WordTokens(encode, np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text has that id alone. Rows
    without a ``doc_id`` come first, and rows that share one lie together.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, first, total = _tokens(tokenizer), TaskContext.get().partitionId(), 0, 0
        press = zstandard.ZstdCompressor(level=3)
        names: list[int | None] = []
        counts: list[int] = []
        held: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            blocks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
            values = [shard, first, len(ids), [len(b) for b in blocks], [to_planes(b, press) for b in blocks], names, counts]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _TYPES, strict=True)], names=_NAMES)

        for batch in batches:
            for part, texts in slices(batch):
                starts, ends = pieces(texts)
                data = texts.data.tobytes()
                ids, sizes = table.of(texts.hashes(starts, ends),
                                      lambda at, s=starts, e=ends, d=data: [d[a:b] for a, b in zip(s[at].tolist(), e[at].tolist(), strict=True)])
                bounds = running(sizes)[np.searchsorted(starts, texts.offsets)]
                for i, name in enumerate(part.column(0).to_pylist()):
                    names.append(name)
                    counts.append(int(bounds[i + 1] - bounds[i]) + 1)
                    held += [ids[bounds[i] : bounds[i + 1]], np.array([end_id], np.uint32)]
                    total += counts[-1]
                    if total >= ROW_IDS:
                        yield row()
                        first, total, names, counts, held = first + total, 0, [], [], []
        if names:
            yield row()

    ordered.mapInArrow(pack, SCHEMA).write.parquet(path)


_NAMES = ["shard", "first", "n_ids", "block_sizes", "planes", "doc_ids", "doc_sizes"]
_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.list_(pa.binary())),
          pa.list_(pa.int64()), pa.list_(pa.int64())]


def read_tokens(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file, not per document
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                flat = np.concatenate([from_planes(p, n, reader) for p, n in zip(r["planes"], r["block_sizes"], strict=True)])
                ends = running(np.array(r["doc_sizes"], np.int64))
                data = memoryview(flat.astype("<u4").tobytes())
                columns = [pa.array(r["doc_ids"], pa.int64()), pa.array(ends[:-1] + r["before"] + r["first"]), pa.array(np.diff(ends)),
                           pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())]
                if ids:
                    columns.append(pa.LargeListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32))).cast(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids
    return rows.join(F.broadcast(offsets), "shard").mapInArrow(unpack, schema)


def token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of every document to a token table, and return what the table holds of each."""
    folder = scratch_folder(spark, "tokens")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder, ids=False)
