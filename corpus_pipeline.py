"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on every document that the one
before kept, and returns documents with the same columns, but for the last,
which returns placed pieces. ``run`` writes each result as Parquet and reads it
for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright.llm import jaccard, language, packing, quality, substrings
from sortwright.llm.labelled import accepted
from sortwright.llm.queries import tokenizer_file
from sortwright.session import written_table

#: Documents below either are rejected: the chance of good quality, the share of n-grams common in a known language.
LEAST_QUALITY, LEAST_LANGUAGE = 0.3, 0.5


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return accepted(docs, lambda texts: model.predict(quality.features(texts)) >= LEAST_QUALITY)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that labelled documents have, with that language as ``lang``.

    Packing goes by it. Without labelled documents, every document stays as it is.
    """
    model = language.fit_documents(docs)
    if not model.languages:
        return docs
    return language.relabelled(docs, model, least=LEAST_LANGUAGE)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, with the smallest id; without words, every row."""
    # ids may be null or repeated, but a row's place in its file is its own
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    numbered = docs.select("*", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *place).alias("_place"))
    first = jaccard.near_duplicates(numbered, "_place").where("_place = component_id").select("_place")
    return numbered.join(first, "_place", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have; documents left without words go."""
    cut = substrings.without_repeats(docs)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_words") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cut.where("removed_words = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids with their places in training sequences of 4096, each in one language."""
    pieces = packing.pieces(docs, tokenizer_file("word_bpe_49k.json"), keep=["lang"], as_bytes=True)
    return packing.pack(pieces, alike="lang", unfold="ids")


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_near_copies),
    ("substring dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
