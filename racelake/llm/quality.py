"""Quality rules: text shape, repetition, and how well public vocabularies fit the text.

Natural text in a language that a vocabulary knows takes few tokens, rarely falls
back to single bytes, and spreads over many tokens. Encoded data, random letters
and text in a broken character set take many tokens a character; keyword lists and
repeated phrases use few different ones. The bands differ by language and script, as
a vocabulary cuts them into pieces of different length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.llm.vocab import WordTokens
from racelake.llm.words import Texts, Words, mix, running, slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

#: Sizes, as powers of 2 tokens, at which the bands give the least token entropy.
LENGTHS = (7.0, 8.5, 10.0, 13.0)
#: Per language, or script for all others: the least and most characters a token, the
#: largest share of byte tokens, and the least bits a token at each of LENGTHS. Those of
#: languages follow the spread over half of 20,598 labelled documents; on the other half,
#: 8,393 of 8,403 clean documents with enough words and few repeats stay, and all 676 others go.
BANDS = {
    "en": (2.02, 8.0, 0.04, (5.63, 6.14, 6.49, 6.74)),
    "de": (2.05, 8.0, 0.06, (5.51, 5.98, 6.31, 6.54)),
    "fr": (1.88, 8.0, 0.07, (5.66, 6.07, 6.36, 6.56)),
    "es": (1.88, 8.0, 0.07, (5.44, 5.87, 6.18, 6.44)),
    "latin": (1.2, 8.0, 0.10, (5.44, 5.87, 6.18, 6.44)),
    "cyrillic": (1.2, 8.0, 0.10, (5.44, 5.87, 6.18, 6.44)),
    "other": (0.25, 8.0, 0.80, (3.8, 4.1, 4.3, 4.5)),
}

#: The labelled documents have under 2.5 characters a token. A text of longer tokens, so of
#: words that the vocabulary knows, may repeat them more; this is the least entropy for those.
FAMILIAR_CHARS = 3.0
FAMILIAR_BITS = (3.85, 4.67, 5.5, 5.5)

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_tokens": "long", "n_byte_tokens": "long", "token_entropy": "double",
    "n_multi_tokens": "long", "n_multi_byte_tokens": "long", "multi_token_entropy": "double", "script": "string",
}


def _fallback_tokens(model: str) -> tuple[WordTokens, np.ndarray]:
    """The vocabulary's tokens of words, and which ids are single bytes."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        return np.array([i for x in ids for i in x], np.uint16), np.array([len(x) for x in ids], np.int64)

    return WordTokens(encode), np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def _multilingual_tokens(ranks: str) -> tuple[WordTokens, np.ndarray]:
    """The same for a byte-level vocabulary; there, pieces of characters count as single bytes."""
    import tiktoken

    with open(ranks, "rb") as file:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pieces = tiktoken.Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=table, special_tokens={})

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [pieces.encode_ordinary(" " + w.decode("utf-8", "replace")) for w in words]
        return np.array([i for x in ids for i in x], np.uint16), np.array([len(x) for x in ids], np.int64)

    broken = np.zeros(max(table.values()) + 1, bool)
    broken[[rank for token, rank in table.items() if "\ufffd" in token.decode("utf-8", "replace")]] = True
    return WordTokens(encode), broken


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur again in the same text, and which of those aren't the first one there."""
    keys = mix(keys + owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | later, later


def _repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]), kind="stable")
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    _, later = _repeats(texts.hashes(starts, ends), owner)
    return np.bincount(owner[later], minlength=texts.size)


def _repeated_words(words: Words, n: int = 3) -> np.ndarray:
    grams, at = words.grams(n)
    again, _ = _repeats(grams, words.owner()[at])
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + n, -1)
    return np.diff(running(np.cumsum(edges)[:-1] > 0)[words.bounds])


def _entropy(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits a token of each text's own token frequencies."""
    sizes = np.diff(bounds)
    keys = np.sort((np.repeat(np.arange(len(sizes), dtype=np.int64), sizes) << 16) | tokens)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)
    counts = np.diff(edges)
    owner = keys[edges[:-1]] >> 16
    weighed = np.bincount(owner, counts * np.log2(counts), minlength=len(sizes))
    n = np.maximum(sizes, 1)
    return np.maximum(np.log2(n) - weighed / n, 0.0)


def _scripts(texts: Texts) -> np.ndarray:
    """The script that most letters of each text are in, judged by the first bytes of characters."""
    count = lambda marks: np.diff(running(marks)[texts.offsets])
    data = texts.data
    latin = count(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128) | (data >= 0xC3) & (data <= 0xC9))
    cyrillic = count((data >= 0xD0) & (data <= 0xD3))
    other = count((data >= 0xCA) & (data <= 0xCF) | (data >= 0xD4))
    names = np.array(["latin", "cyrillic", "other"], object)
    return names[np.argmax(np.stack([latin, cyrillic, other]), axis=0)]


def measure(docs: DataFrame, model: str, ranks: str | None = None) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``; a column of docs with such a name is replaced.

    A null text has no words and measures 0 throughout.
    """
    docs = docs.drop(*MEASURES)
    ranks = ranks or default_ranks()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # loaded for one task: a worker that lives on holds no memory that other jobs need
        vocabularies = [_fallback_tokens(model), _multilingual_tokens(ranks)]
        for batch in batches:
            for part, texts in slices(batch):
                words = texts.words()
                points = texts.code_points()
                chars = running(points[words.ends] - points[words.starts])
                fit = []
                for table, is_byte in vocabularies:
                    tokens, sizes = table.of(words.hashes, words.strings)
                    bounds = running(sizes)[words.bounds]
                    fit += [np.diff(bounds), np.diff(running(is_byte[tokens])[bounds]), _entropy(tokens, bounds)]
                found = [
                    words.counts, np.diff(chars[words.bounds]), np.diff(running(SYMBOLS[texts.data])[texts.offsets]),
                    _repeated_lines(texts, words), _repeated_words(words), *fit, _scripts(texts),
                ]
                types = [pa.float64() if t == "double" else pa.string() if t == "string" else pa.int64()
                         for t in MEASURES.values()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(x, t) for x, t in zip(found, types, strict=True))],
                    names=[*part.schema.names, *MEASURES])

    kinds = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, *(T.StructField(k, kinds[v]) for k, v in MEASURES.items())]))


def base_failed() -> Column:
    """Too few words, or mostly phrases that occur again in the text."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def fits_vocabulary(lang: Column | None = None, bands: dict[str, tuple[float, float, float, tuple[float, ...]]] = BANDS) -> Column:
    """Whether the tokens of a text lie in the bands of its language, or else of its script.

    The multilingual vocabulary gives size and entropy. Byte tokens count by the
    vocabulary that needs fewer, as a language is natural text if either knows it.
    """
    count = lambda name: F.greatest(F.col(name), F.lit(1))
    chars = F.col("word_chars") / count("n_multi_tokens")
    share = F.least(F.col("n_byte_tokens") / count("n_tokens"), F.col("n_multi_byte_tokens") / count("n_multi_tokens"))
    length = F.log2(count("n_multi_tokens"))

    def spread(bits: tuple[float, ...]) -> Column:
        # the least entropy rises ever more slowly, so it is the lowest of the lines through its points
        points = [(0.0, 0.0), *zip(LENGTHS, bits, strict=True)]
        lines = [F.lit(y) + (length - x) * ((y2 - y) / (x2 - x)) for (x, y), (x2, y2) in zip(points[:-1], points[1:], strict=True)]
        return F.col("multi_token_entropy") >= F.least(*lines, F.lit(bits[-1]))

    def fits(band: str) -> Column:
        least, most, bytes_, bits = bands[band]
        return chars.between(least, most) & (share <= bytes_) & (spread(bits) | (chars >= FAMILIAR_CHARS) & spread(FAMILIAR_BITS))

    scripts = ("latin", "cyrillic", "other")
    out = F.lit(False)
    for script in scripts:
        out = F.when(F.col("script") == script, fits(script)).otherwise(out)
    if lang is not None:
        for name in bands.keys() - set(scripts):
            out = F.when((F.col("script") == "latin") & lang.eqNullSafe(name), fits(name)).otherwise(out)
    return out


def judge(docs: DataFrame, model: str, ranks: str | None = None) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``; ``lang``, if there, chooses the bands."""
    docs = docs.drop("base_failed", "kept")
    measured = measure(docs, model, ranks).withColumn("base_failed", base_failed())
    return measured.withColumn("kept", ~F.col("base_failed") & fits_vocabulary(F.col("lang") if "lang" in docs.columns else None))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs, default_model()).drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", "n_byte_tokens", "token_entropy", "script", "n_multi_tokens", "n_multi_byte_tokens", "multi_token_entropy")
