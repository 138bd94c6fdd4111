"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once. At each position its
output links name every piece that ends there, and each of them relaxes the best
score of the position: a single-pass Viterbi search for the segmentation with the
highest total score. A character that no piece covers becomes its UTF-8 bytes, so
decoding gives back the exact text. A BPE model has merge ranks instead of scores; they
are turned into log-probabilities by Zipf's law, so the ids mostly differ from those that
merging in rank order gives. No piece crosses from a visible character to a
space, or holds a line feed, so each word is searched once and looked up after that.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.vocab import WordTokens
from racelake.llm.words import Texts, running, slices

SPACE = "▁"


class Pieces:
    """The pieces of a model file: an automaton to encode with, and their bytes to decode with."""

    def __init__(self, model: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_file=model)
        n = source.get_piece_size()
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in range(n) if source.is_byte(i)}
        fallback = {i: bytes([b]) for b, i in self.bytes.items()}
        plain = [i for i in range(n) if not (i in fallback or source.is_control(i) or source.is_unknown(i))]
        scores = np.array([source.get_score(i) for i in plain])
        if scores.min() < -100:  # merge ranks of a BPE model; their Zipf law gives log-probabilities
            scores = -np.log((3.0 - scores) * np.log(n))
        self.texts = [fallback.get(i, b"") for i in range(n)]
        self.automaton = ahocorasick.Automaton()
        for i, score in zip(plain, scores.tolist(), strict=True):
            piece = source.id_to_piece(i)
            self.texts[i] = piece.replace(SPACE, " ").encode()
            self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()
        self.unknown = float(scores.min()) - 10.0
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.starts = running(self.sizes)
        self.flat = np.frombuffer(b"".join(self.texts), np.uint8)

    def search(self, text: str) -> list[int]:
        """The ids of the best segmentation; of equal ones, the one whose last piece is longest."""
        # a space is written as the mark, and the mark itself, which no piece may then match, as bytes
        word = text.replace(SPACE, "\0").replace(" ", SPACE)
        n, done = len(word), 0
        best, back = [0.0] * (n + 1), [(0, -1)] * (n + 1)

        def reach(end: int) -> None:
            nonlocal done
            while done < end:
                done += 1
                best[done], back[done] = best[done - 1] + self.unknown, (1, -1)

        for last, (size, piece, score) in self.automaton.iter(word):
            reach(last + 1)
            if (total := best[last + 1 - size] + score) > best[last + 1]:
                best[last + 1], back[last + 1] = total, (size, piece)
        reach(n)
        out: list[int] = []
        while n:
            size, piece = back[n]
            n -= size
            out += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[n].encode())]
        return out[::-1]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.search(w.decode()) for w in words]
        return np.array([i for x in found for i in x], np.uint16), np.array([len(x) for x in found], np.int64)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids in a row."""
        sizes = self.sizes[ids]
        ends = running(sizes)
        return self.flat[np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])]


def _cuts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that no piece crosses: from each first space of a run to the next, and line feeds alone."""
    data = texts.data
    marks = np.zeros(len(data) + 1, bool)
    space = data == 32
    marks[: len(data)] = space | (data == 10)
    marks[1 : len(data)] &= ~(space[1:] & space[:-1])
    marks[1:] |= data == 10
    marks[texts.offsets] = True
    marks[-1] = False
    starts = np.flatnonzero(marks)
    return starts, np.append(starts[1:], len(data)).astype(np.int64)


def encode_pieces(docs: DataFrame, model: str, ids: bool = True) -> DataFrame:
    """The pieces of each text.

    Returns ``doc_id``, ``n_pieces``, ``n_byte_pieces``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``exact`` (whether decoding the ids gives
    back the text) and, if asked for, ``ids``. As usual for such models a text starts
    with a space of its own, which decoding removes; a null text counts as empty.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)  # for one task: a worker that lives on holds no memory that other jobs need
        table = WordTokens(pieces.encode)
        is_byte = np.isin(np.arange(len(pieces.texts)), list(pieces.bytes.values()))
        for batch in batches:
            for part, texts in slices(batch):
                starts, ends = _cuts(texts)
                data = texts.data.tobytes()
                found, sizes = table.of(texts.hashes(starts, ends), lambda at, s=starts, e=ends, d=data: [
                    d[a:b] for a, b in zip(s[at].tolist(), e[at].tolist(), strict=True)])
                bounds = running(sizes)[np.searchsorted(starts, texts.offsets)]
                decoded, places = pieces.decode(found), running(pieces.sizes[found])[bounds]
                flat = memoryview(found.astype("<u4").tobytes())
                spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
                exact = [bool(np.array_equal(decoded[a:b], texts.data[c:d])) for a, b, c, d in zip(
                    places[:-1], places[1:], texts.offsets[:-1], texts.offsets[1:], strict=True)]
                columns = [part.column(0), pa.array(np.diff(bounds)), pa.array(np.diff(running(is_byte[found])[bounds])),
                           pa.array([zlib.crc32(flat[4 * a : 4 * b]) for a, b in spans], pa.int64()), pa.array(exact, pa.bool_())]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "n_pieces", "n_byte_pieces", "ids_crc32", "exact", "ids"][: len(columns)])

    spaced = docs.select("doc_id", F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))
    schema = "doc_id long, n_pieces long, n_byte_pieces long, ids_crc32 long, exact boolean"
    return spaced.mapInArrow(rows, schema + ", ids array<int>" * ids)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded``, a result of ``encode_pieces`` with ids, and the ``text`` that the ids stand for."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            flat, bounds = column.flatten().to_numpy(), running(column.value_lengths().fill_null(0).to_numpy())
            texts = [pieces.decode(flat[a:b]).tobytes()[1:] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(rows, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema.fields), "text string"]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every document, and the SHA-256 of the text that they give back."""
    encoded = encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), default_model())
    return decode_pieces(encoded, default_model()).withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")
