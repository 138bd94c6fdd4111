"""Mix sources to target weights.

Each source's words, document after document, are packed into blocks of fixed
length and numbered. The mix is a set of output shards. How many blocks a shard
takes from a source is a multinomial draw with the source's total fixed, so the
whole mix meets its targets. The source's slots run through a pseudorandom
permutation of its block numbers, once per pass over the source, so no block is
taken a second time before all were taken once. Slots and blocks meet in a join on
the block number. Every draw follows from the seed alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.config import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEAT = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
BUCKET_ROWS = 1_000


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeat: float = MAX_REPEAT) -> list[float]:
    """Share the sum of all sizes by weight, with no target above ``max_repeat`` times its size.

    What a full source can't take goes to the others by weight, until none is above its limit.
    """
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > max_repeat * sizes[i]}
        if not full:
            for i in open_:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = float(max_repeat * sizes[i])
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def permuted(at: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of range(n) puts each value: a Feistel network, walked until inside."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out, todo = at.astype(np.uint64), np.arange(len(at))
    keys = np.random.default_rng(seed).integers(1, 1 << 63, 4, dtype=np.uint64)
    while len(todo):
        x = out[todo]
        left, right = x >> np.uint64(half), x & mask
        for key in keys:
            h = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((h ^ (h >> np.uint64(29))) >> np.uint64(17)) & mask
        out[todo] = x = (left << np.uint64(half)) | right
        todo = todo[x >= n]
    return out.astype(np.int64)


def _plan(docs: DataFrame, weights: Sequence[float], max_repeat: float, block_words: int) -> tuple[pd.DataFrame, int]:
    """One row per source: its rank by code point (null last), size, target, blocks and slots; and the row count."""
    found = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.source_size for r in found]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], max_repeat)
    blocks = [-(-size // block_words) for size in sizes]
    slots = [round(t * b / s) if s else 0 for t, b, s in zip(goal, blocks, sizes, strict=True)]
    frame = pd.DataFrame({"rank": range(len(found)), "source": [r.source for r in found], "source_size": sizes,
                          "target": goal, "blocks": blocks, "slots": slots})
    return frame, sum(r.n for r in found)


def _slots(spark: SparkSession, plan: pd.DataFrame, seed: int, shard_blocks: int) -> DataFrame:
    """One row per slot of the mix: its shard, source, the pass over the source, and the block it takes."""
    shards = max(1, int(plan.slots.sum()) // shard_blocks)
    # a source's slots are dealt over spans of shards first, so that no task draws for all shards of a large one
    spans = max(1, shards // 64)
    rows = []
    for r in plan.itertuples():
        sizes = np.diff(np.linspace(0, shards, spans + 1).astype(int))
        dealt = np.random.default_rng([seed, r.rank]).multinomial(r.slots, sizes / shards)
        first, shard = np.cumsum(dealt) - dealt, np.cumsum(sizes) - sizes
        rows += [(int(r.rank), int(r.blocks), int(f), int(d), int(s), int(z))
                 for f, d, s, z in zip(first, dealt, shard, sizes, strict=True) if d]

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                counts = np.random.default_rng([seed, r.rank, r.shard, 1]).multinomial(r.n, np.full(r.width, 1 / r.width))
                slot = r.first + np.arange(r.n)
                epoch, block = slot // r.blocks, slot % r.blocks
                for e in np.unique(epoch):
                    block[epoch == e] = permuted(block[epoch == e], r.blocks, seed + 1_000_003 * r.rank + int(e))
                yield pd.DataFrame({"rank": r.rank, "shard": np.repeat(r.shard + np.arange(r.width), counts),
                                    "epoch": epoch, "block": block})

    spec = "rank int, blocks long, first long, n long, shard long, width int"
    dealt = spark.createDataFrame(rows, spec).repartition(max(1, min(len(rows), shards)))
    return dealt.mapInPandas(draw, "rank int, shard long, epoch long, block long")


def draw_blocks(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeat: float = MAX_REPEAT,
                block_words: int = BLOCK_WORDS, seed: int = 17, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Each row's part in the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``doc_id``, ``source``,
    ``size`` (words), ``print`` (a hash of the text), the ``source_size`` and
    ``target`` of its source, ``taken`` (words the mix takes, repeats counted) and
    ``parts``: for each block it lies in, its first word there, the word after the
    last, and how often the mix takes the block. Rows without words take no part.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("text").alias("print"))
    checkpoint_root(spark)
    sized = sized.checkpoint()  # a few bytes a document, read four times below
    plan, n_rows = _plan(sized, weights, max_repeat, block_words)
    if plan.empty:
        return sized.selectExpr("*", "0L source_size", "0D target", "0L taken",
                                "array(struct(0L as first, 0L as last, 0L as uses)) parts")
    sources = spark.createDataFrame(
        [(int(r.rank), r.source, int(r.source_size), float(r.target)) for r in plan.itertuples()],
        "rank int, source string, source_size long, target double")
    ranked = sized.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # where each document starts in its source: sums within buckets, then over the buckets
    bucket = F.pmod(F.xxhash64("doc_id", "print"), F.lit(max(1, n_rows // BUCKET_ROWS)))
    ranked = ranked.withColumn("bucket", bucket)
    inner = Window.partitionBy("rank", "bucket").orderBy("doc_id", "print", "size").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    totals = ranked.groupBy("rank", "bucket").agg(F.sum("size").alias("total"))
    starts = totals.select("rank", "bucket", (F.sum("total").over(outer) - F.col("total")).alias("offset"))
    placed = (ranked.where("size > 0").withColumn("end", F.sum("size").over(inner)).join(starts, ["rank", "bucket"])
              .withColumn("start", F.col("offset") + F.col("end") - F.col("size")).drop("offset", "end", "bucket"))
    pieces = placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    uses = _slots(spark, plan, seed, shard_blocks).groupBy("rank", "block").agg(F.count("*").alias("uses"))
    part = F.struct(F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("first"),
                    F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")).alias("last"),
                    F.coalesce("uses", F.lit(0)).alias("uses"))
    columns = ["doc_id", "source", "size", "print", "source_size", "target"]
    taken = (pieces.join(uses.hint("merge"), ["rank", "block"], "left").withColumn("part", part)
             .groupBy(*columns, "rank", "start")
             .agg(F.expr("sum((part.last - part.first) * part.uses)").alias("taken"), F.array_sort(F.collect_list("part")).alias("parts")))
    none = ranked.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"), F.lit(None).alias("parts"))
    return taken.select(*columns, "taken", "parts").unionByName(none)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents, in the columns of ``docs``.

    A document comes back once for each pass over its source that takes some of its
    blocks, cut to the words taken in that pass; ``n_chars``, if there, follows the
    text. Documents without words, or of which the mix takes nothing, are left out.
    """
    parts = draw_blocks(docs, **options).where("taken > 0").select("doc_id", "print", "parts").dropDuplicates(["doc_id", "print"])
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    joined = packed.join(parts, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("print")))

    @F.pandas_udf("array<string>")
    def passes(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([cut_passes(text, [(p["first"], p["last"], p["uses"]) for p in part])
                          for text, part in zip(texts, parts, strict=True)])

    mixed = joined.withColumn("mixed_text", F.explode(passes("doc.text", "parts")))
    changed = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text").cast("long")}
    return mixed.select(*(changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns))


def cut_passes(text: str, parts: Sequence[tuple[int, int, int]]) -> list[str]:
    """For each pass, the words of the parts taken in it, with the white space between them."""
    import re

    ends = [0, *(m.end() for m in re.finditer(f"{WORD}[\\x20\\x09-\\x0D]*", text))]
    ends[0] = 0
    out = []
    for turn in range(max(uses for *_, uses in parts)):
        out.append("".join(text[ends[first] : ends[last]] for first, last, uses in parts if uses > turn))
    return out


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return draw_blocks(docs).select("doc_id", "size", "source_size", "target", "taken")
