"""Bounded samples of labelled documents, and scoring of whole tables by a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortwright.session import in_small_batches


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label) of at most ``rows`` documents that have a label.

    The choice depends on a hash of the id alone, so it is the same on every
    run. Labels without an id or value are skipped; an id labelled twice counts
    with its smallest label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).where("id is not null and label is not null")
    chosen = known.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def scored(docs: DataFrame, columns: str, score: Callable[[list[str | None]], dict[str, np.ndarray | list]], id_col: str = "doc_id", text_col: str = "text", texts: int = 512) -> DataFrame:
    """(id, *columns): ``score`` applied to the text of every row, ``texts`` at a time."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, texts):
                part = batch.slice(begin, texts)
                yield pa.record_batch({"id": part["id"]} | {k: pa.array(v) for k, v in score(part["text"].to_pylist()).items()})

    kind = source.schema["id"].dataType.simpleString()
    return in_small_batches(source).mapInArrow(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col)


def accepted(docs: DataFrame, accept: Callable[[list[str | None]], np.ndarray], text_col: str = "text", texts: int = 256) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text ``accept`` is true for."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, texts):
                part = batch.slice(begin, texts)
                yield part.filter(pa.array(np.asarray(accept(part.column(place).to_pylist()), bool)))

    return in_small_batches(docs).mapInArrow(run, docs.schema)
