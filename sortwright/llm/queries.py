"""The operations of this package over whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright.llm import audit, clusters, jaccard, language, neighbours, packing, personal, quality, rules, sentencepieces, sharding, substrings, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    cut = packing.pieces(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)
    return packing.pack(cut)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors to every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards whose row counts differ by one at most, and where each would be with one shard more."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    dealt = sharding.sharded(sized, "doc_id", 16, grown=17).withColumnRenamed("grown_shard", "shard_of_17")
    # only a law that the key alone decides could promise where a row goes when shards are added
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "shard_of_17")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the passages that an earlier one has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.without_repeats(docs)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the smallest doc_id its near copies reach."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"))


def _held_out(parts: int, part: int):
    """Whether a document's id puts it among those that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document's text, learned from two thirds of the documents."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_documents(docs.where(~_held_out(3, 1)))
    return language.languages(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def _decided(scores: DataFrame, parts: int, part: int) -> DataFrame:
    return scores.select("doc_id", _held_out(parts, part).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, learned from three quarters of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return _decided(quality.quality_scores(docs, quality.fit_documents(docs, labels.where(~_held_out(4, 2)))), 4, 2)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return _decided(toxicity.toxicity_scores(docs, toxicity.fit_documents(docs, labels.where(~_held_out(3, 1)))), 3, 1)


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each whole text, two fixed limits on them, and the verdict of learned rules."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    learned = rules.verdict(rules.learn_documents(docs, labels))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rules.measured(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & learned).alias("kept")
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to the same text."""
    pieces = sentencepieces.Pieces(tokenizer_file("piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("digest"))
    ids = sentencepieces.encoded(docs, pieces)
    same = F.xxhash64(sentencepieces.decoding(pieces)("ids")) == F.col("digest")
    return ids.select("doc_id", "ids", F.size("ids").alias("n_ids"), same.alias("round_trip"))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, and the good and toxic documents lost to each."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    marks = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = audit.text_failures(docs).join(marks, "doc_id", "left")
    return audit.interactions(audit.later_copies(rows, "doc_id", "text_sha256", "E"), "source", "ABCDE", ["good", "toxic"])


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster of eight, by ten rounds of exact k-means."""
    return clusters.clustered(_table(spark, data_dir, "embeddings"), k=8, rounds=10, seed=3)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, card numbers and phone numbers in plain form in each document, and all personal data with what the model adds."""
    docs = _table(spark, data_dir, "documents")
    found = personal.personal_data(docs, personal.fit_documents(docs))
    plain = F.filter("spans", lambda s: ~s["learned"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
