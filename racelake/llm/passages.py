"""Remove passages that occur more than once, by relative Lempel-Ziv parsing.

All texts together are the reference that each text is parsed against; ``place`` numbers
its words. It is indexed as blocks: each window of ``WINDOW`` words belongs to the n-gram
in it with the smallest hash, and the words spanned by neighbouring windows with one such
anchor are a block. Equal passages are cut into equal blocks wherever they stand, so one
lookup per block gives the place that it can be copied from. A text is parsed from its
start: a factor grows as long as the next block follows on at the same place. Where a
block shares its anchor with another one but not all its words, a factor ends inside it;
there it grows word by word, as the windows are looked up one by one. Factors of at least
one window are the duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.words import Words, mix, running, signed, slices

WINDOW = 35
ANCHOR = 8
APART = 24  # texts start 2 ** APART places apart

FACTORS = "array<struct<start: int, words: int, source: long>>"


def place(row: str, word: str | int) -> Column:
    """Where a word of a text stands in the reference.

    Texts are dealt by their hash over 2 ** 38 starts. Two texts may share one, which leaves
    open which of them a factor's source means, but never whether words are repeated.
    """
    return F.shiftleft(F.col(row).bitwiseAND((1 << 38) - 1), APART) + (F.col(word) if isinstance(word, str) else F.lit(word))


def elsewhere(at: Column) -> Column:
    """The lowest place of equal words, or the highest for those that stand at the lowest."""
    return F.when(at == F.col("low_place"), F.col("high_place")).otherwise(F.col("low_place"))


def reference_blocks(words: Words, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """The blocks of a slice: text, first and last window in it, hash of the anchor, and hash of all words."""
    n = len(words.hashes)
    owner = words.owner()
    empty = np.empty(0, np.int64)
    if n < window:
        return empty, empty, empty, np.empty(0, np.uint64), np.empty(0, np.uint64)
    grams = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    values, at = words.grams(anchor)
    grams[at] = values
    starts = np.flatnonzero(owner[: n - window + 1] == owner[window - 1 :])
    inside = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1)
    where = np.concatenate([empty, *(starts[i : i + 65536] + inside[starts[i : i + 65536]].argmin(axis=1) for i in range(0, len(starts), 65536))])
    new = np.flatnonzero(np.diff(where, prepend=-1) != 0)
    first = starts[new]
    last = starts[np.append(new[1:], len(starts))[: len(new)] - 1]
    text = owner[first]
    return text, first - words.bounds[text], last - words.bounds[text], grams[where[new]], words.runs(first, last + window)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (``row``, a hash that tells its rows apart, and ``text``) with two lists.

    ``blocks`` has the first and last window of each block that shares its anchor, and the
    ``source`` it equals, or whether its windows need a look of their own (``mixed``);
    ``single`` has the windows of those that do occur elsewhere, with their source. Either
    is null if there are none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                text, first, last, anchor, block = reference_blocks(texts.words(), window)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array(signed(anchor)), pa.array(signed(block))], names=["row", "first", "last", "anchor", "block"])

    blocks = docs.select("row", "text").mapInArrow(cut, "row long, first int, last int, anchor long, block long")
    index = (blocks.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"),
        F.min(place("row", "first")).alias("low_place"), F.max(place("row", "first")).alias("high_place"))
        .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"), "low_place", "high_place"))
    source = F.when(~F.col("mixed"), elsewhere(place("row", "first"))).alias("source")
    found = blocks.select("row", "first", "last", "anchor").join(index, "anchor").groupBy("row").agg(
        F.collect_set(F.struct("first", "last", "mixed", source)).alias("blocks"))
    parsed = docs.join(found, "row", "left")

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = texts.words()
                bounds, lists = words.bounds, part.column("mixed")
                owner = np.repeat(np.arange(part.num_rows), [len(x) for x in lists])
                flat = lists.flatten()
                first, last = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                sizes = (last - first + 1).astype(np.int64)
                at = np.repeat(first - running(sizes)[:-1], sizes) + np.arange(sizes.sum())
                owner = np.repeat(owner, sizes)
                starts = bounds[owner] + at
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(at.astype(np.int32)), pa.array(signed(words.runs(starts, starts + window)))],
                    names=["row", "at", "window"])

    # all columns go along, so that Spark deals out the texts once for both uses of them
    mixed = parsed.select(*docs.columns, F.filter("blocks", lambda b: b["mixed"]).alias("mixed")).where("size(mixed) > 0")
    windows = mixed.mapInArrow(boundaries, "row long, at int, window long")
    often = windows.groupBy("window").agg(
        F.count("*").alias("n"), F.min(place("row", "at")).alias("low_place"), F.max(place("row", "at")).alias("high_place")
    ).where("n > 1").drop("n")
    single = windows.join(often, "window").groupBy("row").agg(
        F.collect_set(F.struct("at", elsewhere(place("row", "at")).alias("source"))).alias("single"))
    return parsed.join(single, "row", "left")


def parse(blocks: pa.ListArray, single: pa.ListArray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """The factors of each text: text, first word, number of words, and source."""

    def flat(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        values = lists.flatten()
        return [np.repeat(np.arange(len(lists)), sizes), *(pc.fill_null(values.field(n).cast(pa.int64()), 0).to_numpy() for n in names)]

    text, first, last, source, mixed = flat(blocks, "first", "last", "source", "mixed")
    whole = mixed == 0
    alone, at, origin = flat(single, "at", "source")
    text, first, last, source = (np.concatenate([a[whole], b]) for a, b in ((text, alone), (first, at), (last, at), (source, origin)))
    order = np.lexsort((first, text))
    text, first, last, source = text[order], first[order], last[order], source[order]
    ends = np.ones(len(text) + 1, bool)  # a factor goes on while text, offset to the source and windows do
    ends[1:-1] = (np.diff(text) != 0) | (np.diff(source - first) != 0) | (first[1:] > last[:-1] + 1)
    begin, end = np.flatnonzero(ends[:-1]), np.flatnonzero(ends[1:])
    return text[begin], first[begin], last[end] - first[begin] + window, source[begin]


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, the ``kept`` words joined by one space, and the ``factors`` of each row of docs.

    A word goes if it lies in ``window`` consecutive words that also stand anywhere
    else in ``docs``, the same text included. Nothing is kept of a passage's first
    occurrence either. Null and empty texts have no words.

    A factor has its first word (``start``), its number of ``words``, and the ``source``: the
    place of equal words elsewhere. ``place`` is that of the row's own first word, so the
    source is word ``source - place`` of the row it lies in. Factors may overlap, where
    words repeat across the end of one.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", "doc_id")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = texts.words()
                text, start, length, source = parse(part.column(3), part.column(4), window)
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edges, words.bounds[text] + start, 1)
                np.add.at(edges, words.bounds[text] + start + length, -1)
                stays = np.cumsum(edges)[:-1] == 0
                gone = np.diff(running(~stays)[words.bounds])
                data, kept = texts.data.tobytes(), []
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                    at = a + np.flatnonzero(stays[a:b])
                    kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]))
                factors = pa.StructArray.from_arrays(
                    [pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(source)], ["start", "words", "source"])
                offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), pa.array(words.counts), pa.array(gone), pa.array(kept, pa.binary()).cast(pa.string()),
                     part.column(5), pa.ListArray.from_arrays(pa.array(offsets), factors)],
                    names=["doc_id", "n_words", "n_removed", "kept", "place", "factors"])

    found = repeated_windows(rows, window).select("row", "text", "doc_id", "blocks", "single", place("row", 0).alias("place"))
    return found.mapInArrow(drop, f"doc_id long, n_words long, n_removed long, kept string, place long, factors {FACTORS}")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to repeated passages, the SHA-256 of what it keeps, and the number of factors removed."""
    kept = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
                       F.size("factors").alias("n_factors"))
