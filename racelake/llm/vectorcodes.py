"""Vector codes: product quantisation with exact integers, where fixed pivots save distances.

Vectors are cut into parts, and each part is coded by the nearest entry of its position's
codebook. The distances from every part to a few fixed pivots are computed once. In each round
only the codebooks move, so the distances between entries and pivots give lower bounds for all
distances between parts and entries (triangle inequality). Entries are tried in the order of
their bounds, and those whose bound exceeds the best distance found are never evaluated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.config import checkpoint_root

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
PIVOTS = 4
#: Vectors handled at once, and stored as one row between the rounds.
BLOCK = 8192


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and finite throughout."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def whole(column: pa.ListArray, width: int) -> np.ndarray:
    """Integer components, cut into parts: vectors x parts x width of a part."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy().astype(np.float64)
    most = (1 << 30) // (isqrt(width // PARTS) + 1)  # squared distances stay within 64 bits
    return np.clip(np.floor(out * SCALE), -most, most).astype(np.int64).reshape(len(sizes), PARTS, -1)


def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows[:, None] - others[None]) ** 2).sum(axis=2))


def far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to n of the entries, each the farthest from those before it."""
    chosen = [0]
    gaps = distances(entries, entries)
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(gaps[chosen].min(axis=0).argmax()))
    return entries[chosen]


def assign(rows: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, book_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each row (of equal ones, the first), its squared distance, and how many distances that took."""
    slack = 1e-3 + 1e-6 * (to_pivots.max(axis=1)[:, None] + book_to_pivots.max(axis=1))  # distances are stored in single precision
    bounds = np.maximum(np.abs(to_pivots[:, None] - book_to_pivots[None]).max(axis=2) - slack, 0.0) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    nearest = np.full(len(rows), len(book), np.int64)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    open_, evaluated = np.arange(len(rows)), 0
    for step in range(len(book)):
        entry = order[open_, step]
        near = bounds[open_, entry] <= best[open_]
        open_, entry = open_[near], entry[near]  # later bounds are larger still
        if not len(open_):
            break
        gaps = ((rows[open_] - book[entry]) ** 2).sum(axis=1)
        evaluated += len(gaps)
        better = (gaps < best[open_]) | (gaps == best[open_]) & (entry < nearest[open_])
        nearest[open_[better]], best[open_[better]] = entry[better], gaps[better]
    return nearest, best, evaluated


@dataclass
class Books:
    """The codebooks, parts x entries x width, and the fixed pivots of each part."""

    entries: np.ndarray
    pivots: list[np.ndarray]

    def codes(self, rows: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries and squared distances of all parts, vectors x parts each."""
        found = [assign(rows[:, p], to_pivots[:, p], self.entries[p], distances(self.entries[p], self.pivots[p])) for p in range(PARTS)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _first_books(kept: DataFrame, width: int) -> Books:
    """The vectors of the smallest ids; of several with one id, the smallest vector."""
    ids = kept.select(F.col("vec_id").alias("chosen")).distinct().orderBy("chosen").limit(ENTRIES)
    first = kept.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("chosen"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    entries = whole(first.orderBy("vec_id").toArrow()["embedding"].combine_chunks(), width).transpose(1, 0, 2)
    return Books(entries, [far_apart(e, PIVOTS) for e in entries])


def _stored(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(block["rows"], np.int32).astype(np.int64).reshape(-1, PARTS, width // PARTS)
    return rows, np.frombuffer(block["to_pivots"], np.float32).astype(np.float64).reshape(len(rows), PARTS, -1)


def encode_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, Books | None]:
    """The codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks that they refer to.

    Vectors that are null or hold a null or a value that isn't finite are left out. A component x counts as
    floor(4096 x). Codebooks start from the smallest ids; each round assigns every part to its nearest entry and
    moves the entries to the floored means of their parts. Returns ``vec_id``, ``label``, ``code`` (two hex
    digits a part) and ``error`` (squared distances, summed). Repeated rows are coded alike. Vectors shorter than
    the longest one, or than a multiple of the parts, end in zeros; extreme components are clipped so that
    distances fit 64 bits. An empty table has no codes and no codebooks.
    """
    checkpoint_root(vectors.sparkSession)
    kept = usable(vectors.select("vec_id", "embedding", "label"))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0]
    label = kept.schema["label"].dataType
    result = T.StructType([kept.schema["vec_id"], T.StructField("label", label), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if longest is None:
        return vectors.sparkSession.createDataFrame([], result), None
    width = PARTS * max(1, -(-longest // PARTS))
    books = _first_books(kept, width)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = whole(part.column(1), width)
                gaps = np.stack([distances(rows[:, p], books.pivots[p]) for p in range(PARTS)], axis=1)
                lists = [pa.ListArray.from_arrays([0, part.num_rows], c) for c in (part.column(0), part.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [*lists, pa.array([rows.astype(np.int32).tobytes()]), pa.array([gaps.astype(np.float32).tobytes()])],
                    names=["ids", "labels", "rows", "to_pivots"])

    blocks = kept.mapInArrow(store, T.StructType([
        T.StructField("ids", T.ArrayType(kept.schema["vec_id"].dataType)), T.StructField("labels", T.ArrayType(label)),
        T.StructField("rows", T.BinaryType()), T.StructField("to_pivots", T.BinaryType())])).checkpoint()

    def moved(books: Books) -> Books:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
            for batch in batches:
                for block in batch.to_pylist():
                    rows, to_pivots = _stored(block, width)
                    codes, _ = books.codes(rows, to_pivots)
                    for p in range(PARTS):
                        np.add.at(total[p], codes[:, p], rows[:, p])
                        count[p] += np.bincount(codes[:, p], minlength=count.shape[1])
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                names=["part", "entry", "n", "total"])

        found = blocks.select("rows", "to_pivots").mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width // PARTS))).alias("total"))
        entries = books.entries.copy()
        for r in found.collect():  # one row per entry at most
            entries[r.part, r.entry] = [t // r.n for t in r.total]
        return Books(entries, books.pivots)

    for _ in range(rounds):
        books = moved(books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(ENTRIES)], object)
        for batch in batches:
            ids, labels = batch.column(0), batch.column(1)
            for i, block in enumerate(batch.select(["rows", "to_pivots"]).to_pylist()):
                codes, gaps = books.codes(*_stored(block, width))
                yield pa.RecordBatch.from_arrays(
                    [ids[i].values, labels[i].values, pa.array(digits[codes].sum(axis=1), pa.string()), pa.array(gaps.sum(axis=1))],
                    names=result.names)

    return blocks.mapInArrow(code, result), books


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error, and the error of all vectors with its label."""
    coded, books = encode_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded = coded.checkpoint()
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))
