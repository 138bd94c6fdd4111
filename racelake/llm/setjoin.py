"""Exact Jaccard join of word n-gram sets, up to connected components.

A set is sorted by hash and cut into position blocks, more than the number of
elements in which two linked sets of its size can differ. Linked sets therefore
share a whole block, and an index list only ever holds sets with the same block:
everything else is skipped without being read. Each list takes the set with the most
index entries as its pivot, and the sets around one pivot are compared through it:
what a set lacks of the pivot and what it adds are short, and the overlap of two
sets follows from those differences alone. No link is missed, equal sets are compared
once, and pairs are never listed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import checkpoint_root
from racelake.llm.components import components
from racelake.llm.words import mix, signed, slices

N = 4
PERCENT = 85
GROUP_ELEMENTS = 1_000_000
GROUP_SETS = 2_000
BUCKET_ELEMENTS = 2_000_000
COLUMNS = 4096


class Blocks:
    """Cuts sets into position blocks for a similarity in percent."""

    def __init__(self, percent: int = PERCENT):
        self.percent = percent
        self.lows, low = [1], 1.0
        while low < 1e12:  # size classes: the smaller set of a pair decides
            low *= (100 / percent) ** 2
            self.lows.append(max(self.lows[-1] + 1, int(low)))

    def most_different(self, smaller: int) -> int:
        """In how many elements a set of this size can differ from a linked larger one."""
        return (100 - self.percent) * smaller // self.percent

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """The index keys of a sorted set of hashes; linked, unequal sets share one at least."""
        n = len(elements)
        differ = self.most_different(n)
        if not differ:
            return np.empty(0, np.uint64)
        own = bisect_right(self.lows, n) - 1
        least = -(-self.percent * n // 100)  # the smallest set it can link with
        out = []
        for size_class in range(bisect_right(self.lows, least) - 1, own + 1):
            largest = self.lows[size_class + 1] - 1
            most = max(1, self.most_different(largest))
            # one block more than can differ, and some for those that stay empty
            blocks = most + 3 + int(np.ceil(2 * most * np.exp(-largest / most)))
            for turn in range(64):
                values = elements if not turn else np.sort(mix(elements + np.uint64(turn)))
                place = ((values >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
                starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
                salt = np.uint64((size_class << 40) + (turn << 32))
                out.append(mix(np.add.reduceat(mix(values), starts) + mix(place[starts] + salt)))
                # two sets could agree in empty blocks only, if both have that many: then both are cut anew
                if blocks - len(starts) < blocks - min(differ, most):
                    break
        return np.concatenate(out)


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each slice of rows with the sorted distinct n-gram hashes of its texts."""
    for batch in batches:
        for part, texts in slices(batch):
            words = texts.words(lower=True)
            grams, at = words.grams(n)
            bounds = np.searchsorted(at, words.bounds)
            sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            for row in np.flatnonzero((words.counts > 0) & (words.counts < n)):
                first, last = words.bounds[row], words.bounds[row + 1]
                whole = (words.hashes[first:last] * (np.arange(last - first, dtype=np.uint64) * np.uint64(2) + np.uint64(3))).sum()
                sets[row] = mix(np.array([whole + np.uint64(last - first)], np.uint64))
            yield part, sets


def _sizes(docs: DataFrame, n: int) -> DataFrame:
    """Per row of docs the size and a hash of its set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, n):
            prints = np.array([mix(s).sum() if len(s) else 0 for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(signed(prints))], names=["doc_id", "n_shingles", "print"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_shingles long, print long")


def packed_keys(docs: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """The index entries of each slice of documents, packed by bucket.

    Keys go to buckets by ranges of their value. A slice sends each of its keys once,
    however many of its documents hold it; those are ``known`` to share it, and go
    along only to be returned. As any bucket can do that, they are dealt out by the
    ids of the slice: its texts may be the same as those of many others.
    """
    packed = "bucket int, docs array<long>, counts array<int>, keys binary, known boolean"

    def pack(ids: np.ndarray, owner: np.ndarray, keys: np.ndarray, bucket: int, known: bool) -> pa.RecordBatch:
        docs_, counts = np.unique(owner, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket], pa.int32()), pa.array([ids[docs_].tolist()], pa.list_(pa.int64())), pa.array([counts.tolist()], pa.list_(pa.int32())),
             pa.array([keys.tobytes()], pa.binary()), pa.array([known])], names=["bucket", "docs", "counts", "keys", "known"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = Blocks(percent)
        for part, sets in _sets(batches, n):
            found = [cut.keys(s) for s in sets]
            ids, keys = part.column(0).to_numpy(), np.concatenate(found)
            owner = np.repeat(np.arange(len(sets)), [len(k) for k in found])
            if not len(keys):
                continue
            _, first, at, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            again = np.flatnonzero(counts[at] > 1)
            if len(again):
                slice_print = mix(ids.astype(np.uint64)).sum()
                yield pack(ids, owner[again], keys[again], int(slice_print % np.uint64(buckets)), True)
            first.sort()
            owner, keys = owner[first], keys[first]
            bucket = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                yield pack(ids, owner[order[a:b]], keys[order[a:b]], int(bucket[order[a]]), False)

    return docs.select("doc_id", "text").mapInArrow(send, packed)


def shared_keys(docs: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """``key`` and ``doc_id`` of the index entries whose key occurs more than once."""

    def match(table: pa.Table) -> pa.Table:
        known = np.repeat(table["known"].to_numpy(), [len(k) // 8 for k in table["keys"].to_pylist()])
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        counts = table["counts"].combine_chunks().flatten().to_numpy()
        ids = np.repeat(table["docs"].combine_chunks().flatten().to_numpy(), counts)
        new = np.flatnonzero(~known)
        order = new[np.argsort(keys[new], kind="stable")]
        same = keys[order][1:] == keys[order][:-1]
        keep = known.copy()
        keep[order[1:][same]] = True
        keep[order[:-1][same]] = True
        return pa.table({"key": signed(keys[keep]), "doc_id": ids[keep]})

    return packed_keys(docs, n, percent, buckets).groupBy("bucket").applyInArrow(match, "key long, doc_id long")


def deal(stars: DataFrame) -> DataFrame:
    """``stars`` (pivot, doc_id, n) with the ``pair`` of parts that each set is compared in.

    A large group is dealt over pairs of parts, each pair with the pivot, so that any
    two of its sets meet. Both elements and sets are bounded: comparing takes memory
    for each element, and for each two sets.
    """
    wanted = F.greatest(F.sum("n") / GROUP_ELEMENTS, F.count("*") / GROUP_SETS)
    parts = stars.groupBy("pivot").agg(F.ceil(wanted).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = stars.join(parts, "pivot").withColumn("part", part)
    everywhere = F.expr("flatten(transform(sequence(0, parts - 1), a -> transform(sequence(a, parts - 1), b -> struct(a as low, b as high))))")
    own = F.expr("transform(sequence(0, parts - 1), b -> struct(least(part, b) as low, greatest(part, b) as high))")
    return dealt.withColumn("pair", F.explode(F.when(F.col("doc_id") == F.col("pivot"), everywhere).otherwise(own)))


def linked(sets: list[np.ndarray], percent: int = PERCENT, pivot: int = 0) -> np.ndarray:
    """For each set the first one that it is connected with, by links among these sets.

    The overlap of x and y is that of the pivot p with itself, less what x and y lack
    of it, plus what both lack, plus what both add.
    """
    base = sets[pivot]
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    place = np.minimum(np.searchsorted(base, flat), len(base) - 1)
    shared = base[place] == flat
    lacks = np.ones((len(sets), len(base)), bool)
    lacks[owner[shared], place[shared]] = False
    missing = lacks.sum(axis=1)
    overlap = (len(base) - missing[:, None] - missing[None, :]).astype(np.float32)
    for at in range(0, len(base), COLUMNS):
        part = lacks[:, at : at + COLUMNS]
        part = part[:, part.any(axis=0)].astype(np.float32)
        overlap += part @ part.T
    added, column, counts = np.unique(flat[~shared], return_inverse=True, return_counts=True)
    often = counts > 1  # an element that only one set adds is in no overlap
    column, who = (np.cumsum(often) - 1)[column[often[column]]], owner[~shared][often[column]]
    order = np.argsort(column, kind="stable")
    column, who = column[order], who[order]
    for at in range(0, int(often.sum()), COLUMNS):
        first, last = np.searchsorted(column, [at, at + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[who[first:last], column[first:last] - at] = 1
        overlap += part @ part.T
    near = np.empty(overlap.shape, bool)
    for row, common in enumerate(overlap):
        common = common.astype(np.int64)
        near[row] = 100 * common >= percent * (sizes[row] + sizes - common)
    label = np.arange(len(sets))
    while True:
        least = np.where(near, label[None, :], len(sets)).min(axis=1)
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def jaccard_components(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """Which documents are connected by links between their sets of word n-grams.

    ``docs`` needs ``doc_id`` and ``text``. Words are lower-cased in A-Z; a text with
    fewer than n words has its whole sequence as one element, and one without words
    an empty set, which links with nothing. Two documents link if their sets overlap
    in ``percent`` of their union. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable, for every row. Rows with the
    same ``doc_id`` count as one document; one without an id has no component.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = _sizes(docs, n).checkpoint()
    full = sized.where("doc_id is not null and n_shingles > 0")
    classes = full.groupBy("n_shingles", "print").agg(F.min("doc_id").alias("rep"))
    members = full.join(classes, ["n_shingles", "print"]).select("doc_id", "rep", "n_shingles").distinct().checkpoint()

    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    entries = shared_keys(docs.where("doc_id is not null"), n, percent, 1 + total // BUCKET_ELEMENTS)
    shared = (entries.join(members.select("doc_id", "rep"), "doc_id")
              .select("key", F.col("rep").alias("doc_id")).distinct().checkpoint())
    lists = shared.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    weights = shared.join(lists, "key").groupBy("doc_id").agg(F.sum("n").alias("weight"))
    pivots = (shared.join(lists.select("key"), "key").join(weights, "doc_id").groupBy("key")
              .agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("best")).select("key", (-F.col("best.col2")).alias("pivot")))
    stars = shared.join(pivots, "key").select("pivot", "doc_id").distinct()
    sizes = members.groupBy(F.col("rep").alias("doc_id")).agg(F.max("n_shingles").alias("n"))
    stars = stars.join(sizes, "doc_id").checkpoint()
    groups = deal(stars).groupBy("doc_id").agg(F.collect_list(F.struct("pivot", "pair.low", "pair.high")).alias("groups"))
    texts = docs.select("doc_id", "text").join(groups, "doc_id")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_, sets in _sets(batches, n):
            found = slice_.column(2)
            counts = np.array([len(g) for g in found], np.int64)
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            flat = found.flatten()
            data = pa.array([s.tobytes() for s in sets], pa.binary())
            for at in range(0, len(owner), 256):
                rows = owner.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [slice_.column(0).take(rows), *(flat.field(i).slice(at, 256) for i in range(3)), data.take(rows)],
                    names=["doc_id", "pivot", "low", "high", "elements"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        sets = [np.frombuffer(e, np.uint64) for e in frame["elements"]]
        label = linked(sets, percent, int(np.argmax(ids == frame["pivot"].iat[0])))
        near = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": ids[near], "b": ids[label[near]]})

    sets = texts.mapInArrow(spread, "doc_id long, pivot long, low int, high int, elements binary")
    links = sets.groupBy("pivot", "low", "high").applyInPandas(compare, "a long, b long")
    same = members.where("doc_id != rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    found = components(links.union(same))
    return (sized.join(found, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def shingle_join(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_components(spark.read.parquet(f"{root}/documents.parquet"))
