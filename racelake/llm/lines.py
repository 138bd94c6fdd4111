"""Drop lines that also stand in an earlier document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.llm.words import slices

MIN_CHARS = 10


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _hash(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _long(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per row of docs and distinct long line in it."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part, _ in slices(whole)):
            ids, rows, keys = batch.column(0), [], []
            for row, text in enumerate(batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                found = {_hash(key) for line in data.split(b"\n") if _long(key := _key(line), min_chars)}
                rows += [row] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], names=["doc_id", "line"])

    return docs.select("doc_id", "text").mapInArrow(explode, "doc_id long, line binary")


def shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document, the hashes of the lines it loses.

    Lines are compared without surrounding white space and without the case of
    A-Z. A line of at least ``min_chars`` characters in at least ``min_docs``
    documents stays only in the smallest ``doc_id`` that holds it. Rows with the
    same ``doc_id`` count as one document; rows without one are never changed.
    """
    lines = _lines(docs.where("doc_id is not null"), min_chars)
    # min and max find two documents in one partial aggregate; only a higher bound needs the exact count
    common = lines.groupBy("line").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    common = common.where("keeper < last")
    if min_docs > 2:
        pairs = lines.select("line", "doc_id").distinct().groupBy("line").count().where(F.col("count") >= min_docs)
        common = common.join(pairs.select("line"), "line")
    extra = lines.join(common.select("line", "keeper"), "line").where(F.col("doc_id") != F.col("keeper"))
    return extra.groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without the lines that an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``; every row and column comes back, with
    two more: ``n_lines`` before dropping and ``n_dropped``. A null text stays
    null and counts as one empty line. A text that loses every line is empty.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    packed = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in rest)).alias("doc"))
    found = shared_lines(docs, min_docs, min_chars)
    joined = packed.join(found, F.col("doc.doc_id") == F.col("doc_id"), "left").select("text", "doc", "dropped")
    schema = T.StructType([*joined.schema.fields[:2], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part, _ in slices(whole)):
            texts, before, lost = [], [], []
            for text, dropped in zip(batch.column("text"), batch.column("dropped"), strict=True):
                lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else [b""]
                gone = set(dropped.as_py() or ())
                kept = [x for x in lines if _hash(_key(x)) not in gone] if gone else lines
                before.append(len(lines))
                lost.append(len(lines) - len(kept))
                texts.append(b"\n".join(kept) if text.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()), batch.column("doc"), pa.array(before, pa.int64()), pa.array(lost, pa.int64())],
                names=schema.names)

    back = [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c == "text" or c in rest]
    return joined.mapInArrow(cut, schema).select(*back, "n_lines", "n_dropped")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its lines, the lines dropped, and the SHA-256 of what is kept."""
    kept = drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
