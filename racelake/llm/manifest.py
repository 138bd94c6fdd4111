"""A Merkle manifest of a dataset, kept as append logs in postorder.

The leaves of a tree are cut into aligned blocks, and one builder hashes each block. It writes
a node when its last leaf has arrived, so a block's log holds its nodes in postorder. How many
nodes precede one follows from the sizes of the subtrees before it; that closed form finds
every sibling of a leaf in the log. Blocks become the leaves of the next layer, until one node is
left. Proofs go the other way: from the top layer down, each block passes its own on to its leaves.

Digests are lower-case hex SHA-256 of their inputs in a row, digests as text. Two consecutive
nodes have one parent; a last one without a neighbour has one of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.config import checkpoint_root

#: Levels that one builder hashes: a block has up to 2 ** LEVELS leaves.
LEVELS = 11

LEFT, RIGHT = "<", ">"


def digest(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    return max(leaves - 1, 0).bit_length()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete; the last one is its root."""
    log: list[str] = []
    left = [""] * levels
    for i, node in enumerate(leaves):
        log.append(node)
        level = 0
        while level < levels and (i >> level & 1 or i == len(leaves) - 1):
            node = digest(left[level] + node if i >> level & 1 else node)
            log.append(node)
            level += 1
        if level < levels:
            left[level] = node
    return log


def position(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where a node stands in the log: after all nodes that were complete before its last leaf, and those below it."""
    last = np.minimum((index + 1) << level, leaves) - 1
    return 2 * last - np.bitwise_count(last).astype(np.int64) + level


def siblings(log: list[str], leaves: int, levels: int) -> list[list[str]]:
    """For each leaf, the other child of each ancestor from the bottom up, marked by its side; empty if there is none."""
    out = []
    for level in range(levels):
        other = (np.arange(leaves) >> level) ^ 1
        there = other << level < leaves
        at = position(level, other, leaves)
        out.append([(LEFT if not o & 1 else RIGHT) + log[a] if t else "" for o, a, t in zip(other.tolist(), at.tolist(), there.tolist(), strict=True)])
    return [list(path) for path in zip(*out, strict=True)] if out else [[] for _ in range(leaves)]


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``at``, their place in the order within their ``tree``, and ``total``, the tree's leaves."""
    row = F.monotonically_increasing_id()
    # sorted across partitions, so that a tree with most of the rows is spread over many
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", row).checkpoint()
    part = F.shiftright("row", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    # where the rows of each partition start in their tree; a tree has one run a partition at most
    earlier = Window.partitionBy("tree").orderBy("part")
    starts = runs.select(F.col("tree").alias("of"), F.col("part").alias("in"), "first", (F.sum("n").over(earlier) - F.col("n")).alias("offset"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return rows.join(starts, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("in"))).select(
        "tree", "node", "item", (F.col("row") - F.col("first") + F.col("offset")).alias("at"), "total")


def _logs(nodes: DataFrame) -> DataFrame:
    """The log of each block of ``nodes`` (``tree``, ``node``, ``item``, ``at``, ``total``), and the items of its leaves."""
    schema = T.StructType([
        nodes.schema["tree"], T.StructField("block", T.LongType()), T.StructField("total", T.LongType()), T.StructField("root", T.StringType()),
        T.StructField("log", T.BinaryType()), T.StructField("items", T.ArrayType(nodes.schema["item"].dataType))])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at").combine_chunks()
        total = table["total"][0].as_py()
        log = append_log(table["node"].to_pylist(), min(LEVELS, height(total)))
        items = table["item"].combine_chunks()
        return pa.table([
            table["tree"].slice(0, 1), table["block"].slice(0, 1), table["total"].slice(0, 1), pa.array([log[-1]]),
            pa.array([bytes.fromhex("".join(log))]), pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)], names=schema.names)

    return nodes.withColumn("block", F.shiftright("at", LEVELS)).groupBy("tree", "block").applyInArrow(build, schema)


def _proved(logs: DataFrame, above: DataFrame | None) -> DataFrame:
    """``tree``, ``at``, ``item``, ``leaf`` and ``proof`` of every leaf in ``logs``; ``above`` has the proofs of their blocks."""
    if above is None:
        joined = logs.withColumn("above", F.array().cast("array<string>"))
    else:
        upper = above.select(F.col("tree").alias("of"), F.col("at").alias("place"), F.col("proof").alias("above"))
        joined = logs.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("place")))
    schema = T.StructType([
        logs.schema["tree"], T.StructField("at", T.LongType()), T.StructField("item", logs.schema["items"].dataType.elementType),
        T.StructField("leaf", T.StringType()), T.StructField("proof", T.ArrayType(T.StringType()))])

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, items = batch.column("tree").slice(i, 1), batch.column("items")[i].values
                block, total, data, above = (batch.column(c)[i].as_py() for c in ("block", "total", "log", "above"))
                text, n = data.hex(), len(items)
                log = [text[a : a + 64] for a in range(0, len(text), 64)]
                paths = siblings(log, n, min(LEVELS, height(total)))
                leaves = [log[a] for a in position(0, np.arange(n), n).tolist()]
                yield pa.RecordBatch.from_arrays([
                    tree.take(pa.array(np.zeros(n, np.int64))), pa.array((block << LEVELS) + np.arange(n)), items,
                    pa.array(leaves), pa.array([p + above for p in paths], pa.list_(pa.string()))], names=schema.names)

    return joined.select("tree", "block", "total", "log", "items", "above").mapInArrow(prove, schema)


def _tree(leaves: DataFrame, *order: str) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each ``tree`` of ``leaves`` (``tree``, ``node``, ``item``), and its layers of logs from the bottom up."""
    nodes, layers = _placed(leaves, *order), []
    nothing = F.lit(None).cast("int").alias("item")
    while True:
        layers.append(_logs(nodes).checkpoint())
        blocks = layers[-1].select("tree", F.col("root").alias("node"), nothing, F.col("block").alias("at"),
                                   F.shiftright(F.col("total") + ((1 << LEVELS) - 1), LEVELS).alias("total"))
        if not blocks.where("total > 1").limit(1).count():
            return _roots(layers), layers
        nodes = blocks.where("total > 1")


def _roots(layers: list[DataFrame]) -> DataFrame:
    """Each tree ends in the layer where one block holds all its nodes."""
    return reduce(DataFrame.unionByName, (layer.where(F.col("total") <= 1 << LEVELS).select("tree", "root") for layer in layers))


def _paths(layers: list[DataFrame]) -> DataFrame:
    """The proof of every leaf, layer by layer from the top."""
    above = None
    for layer in reversed(layers):
        if above is None:
            above = _proved(layer, None)
            continue
        single = layer.where(F.col("total") <= 1 << LEVELS)  # trees that end in this layer
        above = _proved(layer.where(F.col("total") > 1 << LEVELS), above).unionByName(_proved(single, None))
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """A tree over the leaves of each ``tree``, and one over the roots of these trees.

    ``leaves`` needs ``tree`` (a string or null), ``key`` (which orders a tree's leaves), ``node`` (their digests)
    and ``item``, which is handed through. Returns ``item``, ``leaf``, ``subroot`` (of its tree), ``root`` and
    ``proof``: the siblings from the leaf up to the root, each marked by its side. Leaves with equal keys are
    ordered by digest, so repeated rows change nothing but the number of leaves. Null keys and the null tree come
    first. An empty table has no rows.
    """
    checkpoint_root(leaves.sparkSession)
    subroots, layers = _tree(leaves.select("tree", "key", "node", "item"), "key", "node")
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"), F.col("tree").alias("item"))
    top, top_layers = _tree(trees, "key")
    over = _paths(top_layers).select(F.col("item").alias("of"), F.col("leaf").alias("subroot"), F.col("proof").alias("over"))
    root = top.first()
    return _paths(layers).join(over, F.col("tree").eqNullSafe(F.col("of"))).select(
        "item", "leaf", "subroot", F.lit(root.root if root else None).cast("string").alias("root"), F.concat("proof", "over").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def up(node: Column, other: Column) -> Column:
        text = F.substring(other, 2, 64)
        return F.sha2(F.when(other.startswith(LEFT), F.concat(text, node)).when(other.startswith(RIGHT), F.concat(node, text)).otherwise(node), 256)
    return F.aggregate(proof, leaf, up)


def row_digest(*columns: Column) -> Column:
    """A digest of column values: each is ``-`` if null, or else its length in bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents by language, and whether each row still leads to its root.

    A seventh of the rows are checked with a changed ``n_chars``, which their proofs must reveal.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    row = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    item = F.struct("doc_id", F.when(changed, row(F.col("n_chars") + 1)).alias("found"))
    proved = manifest(docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), row(F.col("n_chars")).alias("node"), item.alias("item")))
    folded = proved.withColumn("folded_root", fold(F.coalesce("item.found", "leaf"), F.col("proof")))
    return folded.select("item.doc_id", "leaf", "subroot", "root", F.sha2(F.translate(F.array_join("proof", ""), LEFT + RIGHT, ""), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
