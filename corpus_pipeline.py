"""From raw documents to token pieces for training, in five stages.

Quality rules drop what isn't natural text; lines and whole texts that repeat are
reduced to one copy; the sources are mixed to their target weights; and the mix is
cut into vocabulary pieces. ``run`` writes each stage to a folder of its own under
the session's checkpoint folder and reads it back, so a lost executor costs no
earlier stage.

In every stage but the last, all columns of the documents come back, whatever others they
have. Rows with one id count as one document; those with a null id are
nobody's copies. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import scratch_folder
from racelake.llm import lines, mixing, quality, sentencepieces, setjoin

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage works on, and all others in one, so that no name of theirs can clash."""
    return docs.select(*needed, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns))


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; one without text fails them."""
    measured = quality.measure(packed(docs, "text", "lang"), quality.default_model())
    return unpacked(measured.where(~quality.base_failed() & quality.fits_vocabulary(F.col("lang"))), docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; one that has no other text goes."""
    kept = lines.drop_shared_lines(packed(docs, "doc_id", "text"))
    kept = kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return unpacked(kept, docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    groups = setjoin.jaccard_components(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; one that the mix repeats comes back once for each pass."""
    return mixing.mix_documents(docs)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The vocabulary pieces of each document of the mix."""
    return sentencepieces.encode_pieces(docs, sentencepieces.default_model())


STAGES = [
    ("quality rules", keep_natural_text),
    ("line dedup", drop_known_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("sentence pieces", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = scratch_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
