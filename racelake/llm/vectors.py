"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are sorted by the grid cells of their leading principal dimensions, a
cell being as wide as the largest distance of a link, and cut into blocks. Two blocks
are compared only if their bounding boxes come that close, and a comparison halves
both intervals again and again, skipping what is provably distant, until the rest is
small enough to multiply. Equal vectors are compared once. Links are counted where
they are found and leave as few edges as connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import checkpoint_root
from racelake.llm.components import components

COSINE = 0.9
LEADING = 6
BLOCK = 2048
BLOCKS = 12
BLOCK_BYTES = 16 << 20
LEAF = 512


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _stack(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["embedding"].to_numpy())


def block_size(total: int, row_bytes: int) -> int:
    """Vectors in a block.

    Every block may meet every other, so the bytes shuffled are those of the table times the number of blocks. That
    number stays the same while a block fits into ``BLOCK_BYTES``.
    """
    return max(BLOCK, min(-(-total // BLOCKS), BLOCK_BYTES // row_bytes))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: finite components, not all zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0))


def leading_axes(vectors: DataFrame, n: int) -> np.ndarray:
    """The first principal axes of unit vectors, from one sum of products per task."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, mean, count = None, None, 0
        for frame in frames:
            if len(frame):
                rows = _unit(_stack(frame))
                total = rows.T @ rows if total is None else total + rows.T @ rows
                mean = rows.sum(axis=0) if mean is None else mean + rows.sum(axis=0)
                count += len(rows)
        if count:
            yield pd.DataFrame({"row": range(len(mean)), "products": list(np.hstack([total, mean[:, None]])), "n": count})

    parts = vectors.select("embedding").mapInPandas(products, "row int, products array<double>, n long")
    width = vectors.select(F.size("embedding")).first()[0]
    sums = F.array(*(F.sum(F.col("products")[i]) for i in range(width + 1)))
    rows = parts.groupBy("row").agg(F.sum("n").alias("n"), sums.alias("products")).orderBy("row").collect()
    table = np.array([r.products for r in rows]) / rows[0].n
    _, axes = np.linalg.eigh(table[:, :-1] - np.outer(table[:, -1], table[:, -1]))
    return axes[:, ::-1][:, :n]


def near(a: np.ndarray, b: np.ndarray, pa: np.ndarray, pb: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of linked rows of two sorted intervals; pa and pb are their leading coordinates."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        gap = np.maximum(0, np.maximum(pa[i:j].min(0) - pb[k:m].max(0), pb[k:m].min(0) - pa[i:j].max(0)))
        if gap @ gap > 2 - 2 * cosine + 1e-9:
            continue
        if max(j - i, m - k) > LEAF:
            if j - i >= m - k:
                todo += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
            else:
                todo += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
            continue
        x, y = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
        if len(x):
            yield x + i, y + k


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Point each place at the smallest one connected with it, given earlier roots and new links."""
    root = root.copy()
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        root = root[root]
        if (root == before).all():
            return root


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``vectors`` needs ``vec_id`` and ``embedding``; shorter vectors count as ending in zeros. Two vectors link if
    their cosine, in double precision, is at least ``cosine``. A vector that is null or
    zero, or holds a null or a value that isn't finite, links with nothing and is its
    own component, as is one without an id. ``kept`` marks the smallest id of each.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    length = F.size("embedding")
    longest = vectors.agg(F.max(length)).first()[0]
    kind = vectors.schema["embedding"].dataType
    zeros = F.array_repeat(F.lit(0).cast(kind.elementType), F.lit(longest) - length)
    rows = vectors.select("vec_id", F.when(length < F.lit(longest), F.concat("embedding", zeros)).otherwise(F.col("embedding")).alias("embedding"))
    classes = (usable(rows).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight"))
               .checkpoint())
    total = classes.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = leading_axes(classes, LEADING)
    cell = float(np.sqrt(2 - 2 * cosine))
    stored = np.dtype(np.float32 if kind.elementType.typeName() == "float" else np.float64)
    size = block_size(total, longest * stored.itemsize)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cells = np.floor(_unit(_stack(frame)) @ axes / cell).astype(int) if len(frame) else []
            frame["cells"] = list(cells)
            yield frame

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for frame in [*frames, None]:
            held = held if frame is None else pd.concat([held, frame], ignore_index=True)
            while len(held) >= size or frame is None and len(held):
                part, held = held[:size], held[size:]
                vectors = _stack(part).astype(stored)
                places = _unit(vectors) @ axes
                yield pd.DataFrame([{
                    "block": int(part["rep"].iat[0]), "low": places.min(0).tolist(), "high": places.max(0).tolist(), "ids": part["rep"].tolist(),
                    "weights": part["weight"].tolist(), "rows": vectors.tobytes()}])

    order = [F.col("cells")[i] for i in range(axes.shape[1])]
    projected = classes.mapInPandas(project, f"embedding {kind.simpleString()}, rep long, weight long, cells array<int>")
    # full blocks, however many partitions the session shuffles to: the pairs grow with the square of their number
    blocks = (projected.repartitionByRange(*order, "rep").coalesce(1 + total // (4 * size)).sortWithinPartitions(*order, "rep")
              .mapInPandas(cut, "block long, low array<double>, high array<double>, ids array<long>, weights array<long>, rows binary").checkpoint())
    # blocks meet in the cells of the first axis that they cover, each pair in the first cell that both cover or touch
    first = lambda end: F.floor(F.col(end)[0] / cell)
    boxes = blocks.select("block", "low", "high", F.explode(F.sequence(first("low"), first("high") + 1)).alias("cell"))
    other = boxes.select(*(F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")), "cell")
    other = other.union(other.withColumn("cell", F.col("cell") + 1)).distinct()
    gaps = F.transform(F.arrays_zip("low", "high", "other_low", "other_high"), lambda z: F.greatest(
        F.lit(0.0), z["low"] - z["other_high"], z["other_low"] - z["high"]))
    close = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g) <= cell * cell + 1e-9
    pairs = boxes.join(other, "cell").where(close).select(F.least("block", "other_block").alias("x"), F.greatest("block", "other_block").alias("y")).distinct()
    left = blocks.select(F.col("block").alias("x"), F.struct("ids", "weights", "rows").alias("a"))
    right = blocks.select(F.col("block").alias("y"), F.struct("ids", "weights", "rows").alias("b"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for x, y, a, b in frame[["x", "y", "a", "b"]].itertuples(index=False):
                ids = [np.array(s["ids"]) for s in (a, b)]
                weights = [np.array(s["weights"]) for s in (a, b)]
                units = [_unit(np.frombuffer(s["rows"], stored).reshape(len(i), -1)) for s, i in zip((a, b), ids, strict=True)]
                places = [u @ axes for u in units]
                links = [np.zeros(len(i), np.int64) for i in ids]
                root = np.arange(len(ids[0]) + len(ids[1]))
                new = [np.empty((2, 0), int)]
                for i, j in near(*units, *places, cosine):
                    np.add.at(links[0], i, weights[1][j])
                    if x != y:
                        np.add.at(links[1], j, weights[0][i])
                    new.append(np.stack([i, j + len(ids[0])]))
                    if sum(n.shape[1] for n in new) > len(root):
                        root, new = _joined(root, *np.hstack(new)), new[:1]
                root = _joined(root, *np.hstack(new))
                both = np.concatenate(ids)
                linked = np.flatnonzero(both != both[root])
                out = pd.DataFrame({"a": np.concatenate(ids), "b": np.concatenate(ids), "links": np.concatenate(links)})
                yield out[out["links"] > 0]
                yield pd.DataFrame({"a": both[linked], "b": both[root[linked]], "links": 0})

    met = pairs.join(left, "x").join(right, "y").select("x", "y", "a", "b")
    found = met.mapInPandas(compare, "a long, b long, links long").checkpoint()
    counts = found.groupBy(F.col("a").alias("rep")).agg((F.sum("links") - 1).alias("n"))
    members = usable(rows).join(classes.select("embedding", "rep"), "embedding").select("vec_id", "rep")
    joined = components(found.where("a != b").select("a", "b").union(members.where("vec_id != rep").select("rep", "vec_id")))
    done = members.distinct().join(counts, "rep").join(joined, F.col("vec_id") == F.col("id"), "left").select(F.col("vec_id").alias("found_id"), "n", "component")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(done, F.col("vec_id") == F.col("found_id"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def vector_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The links and component of every vector."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
