"""The corpus pipeline keeps clean documents and acts on what its stages find."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sortwright.llm import packing
from sortwright.llm.queries import tokenizer_file


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stages_keep_columns_and_only_drop_rows(spark, table):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], table)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    names, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written_table(stage(spark, docs, data_dir), "stage")
        assert docs.columns == names and 0.6 * left < docs.count() <= left, name
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == left


@pytest.mark.parametrize("known", [["en"], ["en", "fr"], ["en", "fr", "de", "es"], []])
def test_foreign_texts_go_however_many_languages_are_known(spark, data_dir, known):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    own = docs.where(F.col("lang").isin(known)) if known else docs.withColumn("lang", F.lit(None).cast("string"))
    foreign = [(-1, "Привет мир, это текст о погоде и людях. " * 8, None), (-2, "Τον ήλιο και τη θάλασσα αγαπούν όλοι εδώ. " * 8, None)]  # made up for the test
    kept = corpus_pipeline.known_language(spark, own.union(spark.createDataFrame(foreign, own.schema)), data_dir)
    assert kept.where("doc_id < 0").count() == (0 if known else 2)
    assert kept.where("doc_id >= 0").count() >= 0.99 * own.count()


def test_one_row_stays_of_each_group_of_copies(spark, data_dir):
    a, b = "a b c d e f g", "h i j k l m n"
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, b), (1, "o p q"), (None, "r s t"), (None, "r s t"), (3, None), (3, None)]
    docs = corpus_pipeline.written_table(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "copies")
    kept = corpus_pipeline.one_of_near_copies(spark, docs, data_dir).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (1, "o p q"), (None, "r s t"), (3, None), (3, None)])


def test_language_found_in_the_text_decides_what_is_packed_together(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    true = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    partly = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    known = corpus_pipeline.written_table(corpus_pipeline.known_language(spark, partly, data_dir), "languages")
    packed = corpus_pipeline.packed(spark, known, data_dir).select("doc_id", "lang", "sequence_id").collect()
    assert sum(r["lang"] == true[r["doc_id"]] for r in packed) > 0.98 * len(packed)
    assert len({(r["sequence_id"], r["lang"]) for r in packed}) == len({r["sequence_id"] for r in packed})


def test_token_ids_travel_as_one_value_and_come_out_as_arrays(spark, data_dir, monkeypatch):
    tables = []
    monkeypatch.setattr(packing, "written_table", lambda df, name: tables.append(df) or corpus_pipeline.written_table(df, name))
    long = " ".join(f"word{i}" for i in range(3000))
    docs = spark.createDataFrame([(1, "a short text", "en"), (2, long, "en"), (3, None, None), (4, "", "fr")], "doc_id long, text string, lang string")
    out = corpus_pipeline.packed(spark, docs, data_dir)
    assert dict(tables[0].dtypes)["ids"] == "binary" and dict(out.dtypes)["ids"] == "array<int>"
    plain = packing.pieces(docs, tokenizer_file("word_bpe_49k.json"))
    ids = lambda df: {(r["doc_id"], r["piece"]): r["ids"] for r in df.collect()}
    assert ids(out) == ids(plain) and len(ids(out)) > 4
    assert corpus_pipeline.packed(spark, docs.limit(0), data_dir).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, data_dir):
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('some words ', 1000) as text", "'en' as lang")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.packed):
        stage(spark, docs.limit(5), data_dir)
        sizes = docs.mapInArrow(lambda batches: (pa.record_batch({"bytes": [b.nbytes]}) for b in batches), "bytes long").collect()
        assert sum(r["bytes"] for r in sizes) > 30e6 and max(r["bytes"] for r in sizes) < 10e6
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def test_language_stage_passes_texts_through_python_once(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = corpus_pipeline.known_language(spark, docs, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
