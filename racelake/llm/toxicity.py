"""Toxicity by the nearest labelled examples.

Examples and documents are TF-IDF vectors over the terms that tell the labels apart: words
and their first letters, which covers inflected forms. An inverted index holds the examples in
blocks, with the largest weight of every term in each block. These give an upper bound for the
cosine of any example there, so blocks are visited from the most promising on, until no
other one can hold a nearer example: the nearest ones are exact. They vote by their distance,
and how often examples with such a vote were toxic, each judged without itself, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.words import Texts, running, signed, slices

#: Bound of the labelled rows that are learned from: those whose ids have the smallest hashes.
EXAMPLES = 16384
#: Terms kept: the most telling ones, if their label counts differ by more than chance (chi-squared).
TERMS = 4096
LEAST_CHI2 = 40.0
STEM_BYTES = 6
NEIGHBOURS = 15
BLOCK = 64

_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and of its first letters, A-Z in lower case, and the text that each belongs to."""
    inside = np.concatenate([_INSIDE[texts.data], [False]])
    first = np.zeros(len(inside), bool)
    first[texts.offsets] = True
    starts = np.flatnonzero(inside & (first | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first[1:])) + 1
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    stems = texts.hashes(starts, np.minimum(ends, starts + STEM_BYTES), True) ^ np.uint64(1)
    return np.concatenate([texts.hashes(starts, ends, True), stems]), np.concatenate([owner, owner])


class Vocabulary:
    """The terms that count, by hash, and their inverse document frequencies."""

    def __init__(self, hashes: np.ndarray, idf: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.idf = hashes[order], idf[order]

    def vectors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms and weights of all texts in a row, unit length each, and where each text's terms start."""
        if not len(self.hashes):
            return np.empty(0, np.int64), np.empty(0), np.zeros(texts.size + 1, np.int64)
        found, owner = terms(texts)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        known = self.hashes[at] == found
        keys, counts = np.unique(owner[known] * len(self.hashes) + at[known], return_counts=True)
        owner, term = np.divmod(keys, len(self.hashes))
        weights = (1 + np.log(counts)) * self.idf[term]
        norms = np.sqrt(np.bincount(owner, weights * weights, texts.size))
        return term, weights / norms[owner], running(np.bincount(owner, minlength=texts.size))


class BlockMaxIndex:
    """Unit vectors by term, in blocks, with each term's largest weight in each block."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # examples with the same heaviest term lie together, so that bounds are tight
        heaviest = np.array([t[np.argmax(w)] if len(t) else n_terms for t, w in vectors], np.int64)
        order = np.lexsort([ids, toxic, heaviest])
        self.ids, self.toxic = ids[order], toxic[order].astype(float)
        vectors = [vectors[i] for i in order]
        sizes = [len(t) for t, _ in vectors]
        term = np.concatenate([np.empty(0, np.int64), *(t for t, _ in vectors)]).astype(np.int64)
        weight = np.concatenate([np.empty(0), *(w for _, w in vectors)])
        example = np.repeat(np.arange(len(vectors)), sizes)
        self.blocks = -(-len(vectors) // BLOCK)
        at = np.lexsort([example, term])
        self.example, self.weight = example[at], weight[at]
        cell = term[at] * self.blocks + self.example // BLOCK
        cells = n_terms * self.blocks
        self.starts = np.searchsorted(cell, np.arange(cells + 1))
        self.most = np.zeros(cells)
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(n_terms, self.blocks)
        empty = np.array(sizes, int) == 0
        #: The share of toxic examples among those without any known term, or else of all.
        self.silent = float((self.toxic[empty].sum() + self.toxic.mean()) / (empty.sum() + 1)) if len(vectors) else 0.0

    def cosines(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples in some blocks that share a term, and their cosines."""
        cells = (term[:, None] * self.blocks + blocks).ravel()
        first, sizes = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
        ends = running(sizes)
        at = np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])
        totals = np.bincount(self.example[at], self.weight[at] * np.repeat(np.repeat(weight, len(blocks)), sizes), len(self.ids))
        found = np.flatnonzero(totals)
        return found, totals[found]

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest examples that share a term, and their cosines; of equal ones, the first in the index."""
        bounds = weight @ self.most[term]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        found, cosines, at, step = np.empty(0, np.int64), np.empty(0), 0, 4
        while at < len(order) and (len(found) < k or bounds[order[at]] >= cosines[-1] - 1e-9):
            more, values = self.cosines(term, weight, order[at : at + step])
            found, cosines = np.concatenate([found, more]), np.concatenate([cosines, values])
            best = np.lexsort([found, -np.round(cosines, 12)])[:k]
            found, cosines = found[best], cosines[best]
            at, step = at + step, 2 * step
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray, k: int = NEIGHBOURS) -> float:
        """The share of toxic ones, by closeness; a neighbour that is missing votes like examples without known terms."""
        weights = 1 / (1.05 - np.minimum(cosines, 1.0))
        missing = (k - len(found)) / 1.05
        return float((weights @ self.toxic[found] + missing * self.silent) / (weights.sum() + missing))


def calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function from votes to the share of toxic examples that fits best: where steps start, and their height."""
    values, at = np.unique(votes, return_inverse=True)
    steps: list[list[float]] = []
    for value, n, bad in zip(values.tolist(), np.bincount(at).tolist(), np.bincount(at, toxic).tolist(), strict=True):
        steps.append([value, n, bad])
        while len(steps) > 1 and steps[-2][2] * steps[-1][1] >= steps[-1][2] * steps[-2][1]:
            _, n, bad = steps.pop()
            steps[-1][1] += n
            steps[-1][2] += bad
    return np.array([s[0] for s in steps]), np.array([(s[2] + 0.5 * (s[2] / s[1])) / (s[1] + 0.5) for s in steps])


class Judge:
    """What was learned: the vocabulary, the index of examples, and how votes become scores."""

    def __init__(self, vocabulary: Vocabulary, index: BlockMaxIndex, steps: tuple[np.ndarray, np.ndarray]):
        self.vocabulary, self.index, self.steps = vocabulary, index, steps

    def score(self, vote: float) -> float:
        starts, heights = self.steps
        return float(np.interp(vote, starts, heights)) if len(starts) else vote


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, n_terms: int = TERMS) -> Judge:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Takes at most ``examples`` labelled rows. Rows without an id, a label or a text teach nothing.
    Without any labelled rows, every score is 0.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    rows = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").dropDuplicates(["doc_id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                found, owner = terms(texts)
                order = np.lexsort([owner, found])
                found, owner = found[order], owner[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                toxic = part.column(2).to_numpy(zero_copy_only=False)[owner[new]]
                values, at = np.unique(found[new], return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(values)), pa.array(np.bincount(at, minlength=len(values))),
                                                  pa.array(np.bincount(at, toxic, len(values)))], names=["term", "n", "bad"])

    total, bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    a, n = F.col("bad"), F.col("n")
    # how far the counts of a two by two table of term and label are from independence
    chi2 = total * F.pow(a * total - n * bad, 2) / (n * (total - n) * float(bad) * float(total - bad))
    counted = rows.mapInArrow(count, "term long, n long, bad double").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    telling = counted.where((n < total) & (chi2 >= LEAST_CHI2)).orderBy(chi2.desc(), "term").limit(n_terms).collect() if 0 < bad < total else []
    vocabulary = Vocabulary(np.array([r.term for r in telling], np.int64).view(np.uint64),
                            np.log(total / np.array([r.n for r in telling], float)) if telling else np.empty(0))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                term, weight, bounds = vocabulary.vectors(texts)
                ends = pa.array(bounds.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.ListArray.from_arrays(ends, pa.array(term)), pa.ListArray.from_arrays(ends, pa.array(weight))],
                    names=["doc_id", "toxic", "terms", "weights"])

    known = rows.mapInArrow(cut, "doc_id long, toxic long, terms array<long>, weights array<double>").toArrow()
    vectors = [(np.array(t, np.int64), np.array(w)) for t, w in zip(known["terms"].to_pylist(), known["weights"].to_pylist(), strict=True)]
    index = BlockMaxIndex(known["doc_id"].to_numpy(), known["toxic"].to_numpy(), vectors, len(telling))
    place = {int(d): i for i, d in enumerate(index.ids)}
    votes = []
    for doc_id, (term, weight) in zip(known["doc_id"].to_pylist(), vectors, strict=True):
        found, cosines = index.nearest(term, weight, NEIGHBOURS + 1)
        others = found != place[doc_id]
        votes.append(index.vote(found[others][:NEIGHBOURS], cosines[others][:NEIGHBOURS]))
    return Judge(vocabulary, index, calibration(np.array(votes), known["toxic"].to_numpy().astype(float)) if votes else (np.empty(0), np.empty(0)))


def judge(docs: DataFrame, judge: Judge) -> DataFrame:
    """The ``score`` of each text of ``docs`` (``doc_id``, ``text``), and its evidence.

    ``score`` estimates from 0 to 1 how likely a text is toxic. ``nearest`` lists the closest labelled
    examples: id, cosine and label. It is empty for a text that shares no telling term with any, such
    as a null or empty one; its score is that of examples like it. Rows that repeat are judged alike.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = judge.index
        kind = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])
        alone = judge.score(index.vote(np.empty(0, np.int64), np.empty(0)))
        for batch in batches:
            for part, texts in slices(batch):
                term, weight, bounds = judge.vocabulary.vectors(texts)
                scores, evidence = np.full(texts.size, alone), [[]] * texts.size
                for i in np.flatnonzero(np.diff(bounds)).tolist():
                    a, b = bounds[i], bounds[i + 1]
                    found, cosines = index.nearest(term[a:b], weight[a:b])
                    scores[i] = judge.score(index.vote(found, cosines))
                    evidence[i] = [{"doc_id": d, "cosine": c, "toxic": t} for d, c, t in zip(
                        index.ids[found].tolist(), cosines.tolist(), index.toxic[found].astype(int).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), pa.array(evidence, pa.list_(kind))],
                                                 names=["doc_id", "score", "nearest"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, score double, nearest array<struct<doc_id: long, cosine: double, toxic: int>>")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels; the others are held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = judge(docs, learn(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
                        F.transform("nearest", lambda x: x["doc_id"]).alias("nearest"))
