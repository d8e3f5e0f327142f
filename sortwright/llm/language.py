"""Language identification with string kernels.

A text is the set of its character n-grams (lengths 1 to 3 blended). The kernel of
two texts counts the n-grams that both have, over the geometric mean of their
numbers. Some labelled texts serve as landmarks: by the Nystrom method a text
is described by its kernels with them alone, and one ridge regression per
language separates it from the rest. Whole batches are scored by matrix products.

Which language fits best says nothing about texts in none of them. Those show by
how few of their n-grams are common in any one language (``familiarity``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortwright.llm.labelled import scored
from sortwright.llm.text import has_letter
from sortwright.session import in_small_batches

#: Labelled texts to fit on, and landmarks, both over all languages.
SAMPLE_ROWS, LANDMARKS = 3_000, 128
#: Texts that each language may have in the sample, however many languages there are.
LEAST_ROWS = 32
LENGTHS, BUCKETS = 3, 1 << 16
RIDGE, SHARPNESS = 1e-2, 4.0
#: An n-gram is common in a language if more than this share of its labelled texts have it.
COMMON = 0.02
UNDETERMINED = "und"
_STEP = 1 << 20
_CODES = re.compile(r"(?<!\S)[^\s\d]*+\d\S*")


def grams(text: str | None) -> np.ndarray:
    """Which of the hashed n-grams a text has, white space and case aside."""
    seen = np.zeros(BUCKETS, bool)
    for begin in range(0, len(text or ""), _STEP):
        part = text[max(0, begin - LENGTHS + 1) : begin + _STEP].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).copy()
        codes[codes <= 32] = 32
        h = np.zeros(len(codes), np.uint32)
        for n in range(1, LENGTHS + 1):
            h = h[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] * np.uint32(0x9E3779B1)
            seen[(h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n) >> np.uint32(16)] = True
    return seen


class LanguageModel(NamedTuple):
    """``landmarks`` holds the n-grams (of ``vocabulary``) of each landmark over the root of their number,
    ``common`` which n-grams are common in each language."""

    languages: list[str]
    vocabulary: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    common: np.ndarray

    def kernels(self, texts: list[str | None]) -> np.ndarray:
        seen = np.empty((len(texts), len(self.vocabulary)), np.float32)
        size = np.empty(len(texts), np.float32)
        for i, text in enumerate(texts):
            own = grams(text)
            size[i] = max(1, np.count_nonzero(own))
            seen[i] = own[self.vocabulary]
        return (seen @ self.landmarks) / np.sqrt(size)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share, 0 to 1, among all."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        margin = SHARPNESS * (self.kernels(texts) @ self.weights + self.bias)
        share = np.exp(margin - margin.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        known = np.array([has_letter(t) for t in texts], bool)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, share[np.arange(len(texts)), best], 0.0).astype(float)

    def familiarity(self, texts: list[str | None]) -> np.ndarray:
        """The share of each text's n-grams that are common in the language that has most of them.

        Another language can only add to it. Words with digits (codes, numbers) are in no language
        and don't count; texts without a letter in other words have 0.
        """
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            text = _CODES.sub("", text or "")
            if self.languages and has_letter(text):
                out[i] = self.common[:, np.flatnonzero(grams(text))].mean(axis=1).max()
        return out


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on labelled texts. Without any, every text is undetermined. Each language has a landmark at least."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), np.zeros((0, BUCKETS), bool))
    label = np.array([names.index(x) for x in languages])
    turn = np.zeros(len(label), int)
    for k in range(len(names)):
        turn[label == k] = np.arange((label == k).sum())
    chosen = np.lexsort((label, turn))[: max(landmarks, len(names))]  # as many of each language as there are
    own = np.stack([grams(texts[i]) for i in chosen])
    having = np.zeros((len(names), BUCKETS), np.int32)
    for text, k in zip(texts, label):
        having[k] += grams(text)
    common = having > COMMON * np.bincount(label)[:, None]
    vocabulary = np.flatnonzero(own.any(axis=0))
    sides = (own[:, vocabulary] / np.sqrt(np.maximum(own.sum(axis=1), 1))[:, None]).T.astype(np.float32)
    model = LanguageModel(names, vocabulary, sides, np.zeros((len(chosen), len(names))), np.zeros(len(names)), common)
    kernel = np.concatenate([model.kernels(texts[i : i + 256]) for i in range(0, len(texts), 256)]).astype(float)
    value, vector = np.linalg.eigh(sides.T.astype(float) @ sides)
    good = value > 1e-6 * value.max()
    root = vector[:, good] / np.sqrt(value[good])
    x = kernel @ root
    # every language weighs the same, however many texts it has
    weight = 1 / np.bincount(label)[label]
    weight /= weight.sum()
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    middle, level = weight @ x, weight @ target
    centred = x - middle
    inner = centred.T @ (centred * weight[:, None])
    solved = np.linalg.solve(inner + RIDGE * np.trace(inner) / max(1, len(inner)) * np.eye(len(inner)) + 1e-9 * np.eye(len(inner)), centred.T @ ((target - level) * weight[:, None]))
    return model._replace(weights=root @ solved, bias=level - middle @ solved)


def fit_documents(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on documents that have a ``lang`` and letters in their text.

    Every language gets an equal part of ``rows``, but ``LEAST_ROWS`` at least,
    so that rare ones are learned too. The choice depends on hashes of the ids.
    """
    known = docs.where("lang is not null and doc_id is not null and text rlike '\\\\p{L}'")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n")).collect()
    each = max(LEAST_ROWS, rows // max(1, len(sizes)))
    # ids below the limit are enough for each language, and few enough to be ranked in one task
    limits = docs.sparkSession.createDataFrame([(r["lang"], (2.0 * each + 64) / max(1, r["n"])) for r in sizes], "lang string, below double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / F.lit(float(1 << 31))
    drawn = known.join(F.broadcast(limits), "lang").where(draw < F.col("below")).select("lang", "doc_id").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "doc_id"))
    chosen = drawn.withColumn("rank", rank).where(F.col("rank") <= each).select("lang", "doc_id")
    sample = known.join(F.broadcast(chosen), ["lang", "doc_id"]).select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "lang", "text"])
    return fit(list(sample["text"]), list(sample["lang"]))


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; texts without a letter are ``und`` with score 0."""
    return scored(docs, "lang_pred string, score double", lambda texts: dict(zip(("lang_pred", "score"), model.predict(texts))), texts=128)


def relabelled(docs: DataFrame, model: LanguageModel, lang_col: str = "lang", text_col: str = "text", least: float = 0.0) -> DataFrame:
    """``docs`` with the likeliest language of each text in ``lang_col``, whatever was there.

    Rows whose text is less familiar than ``least`` go in the same pass, so that a task needs one Python worker.
    """
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 128):
                part = batch.slice(begin, 128)
                if least > 0:
                    part = part.filter(pa.array(model.familiarity(part.column(text).to_pylist()) >= least))
                if not part.num_rows:
                    continue
                found = pa.array(model.predict(part.column(text).to_pylist())[0], part.schema.field(lang).type)
                yield part.set_column(lang, lang_col, found)

    return in_small_batches(docs).mapInArrow(run, docs.schema)
