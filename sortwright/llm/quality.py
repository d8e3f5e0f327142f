"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table over its bins, and so have a few
pairs of features. Tables are learned by cyclic boosting: in each round every
feature in turn gets one shallow tree fitted to what the others leave
unexplained, added to its table. A score is a sum of table entries, so each
feature's part in it can be read off.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sortwright.llm import text as tx
from sortwright.llm.labelled import labelled_sample, scored

FEATURES = (
    "log_words", "word_bytes", "symbols", "marks", "capitals", "digits", "letters",
    "lines", "distinct_words", "distinct_triples", "top_word", "repeated_neighbours", "repeated_lines",
)
#: Labelled documents that a model is fitted on.
SAMPLE_ROWS = 20_000
BINS, ROUNDS, PAIRS, RATE, LEAF_ROWS = 24, 60, 6, 0.2, 8

_KINDS = np.zeros((256, 6), np.int64)
_KINDS[list(b"#*$%&|<>"), 0] = 1
_KINDS[list(b"!?,.;:"), 1] = 1
_KINDS[65:91, 2] = 1
_KINDS[48:58, 3] = 1
_KINDS[97:123, 4] = _KINDS[65:91, 4] = _KINDS[128:, 4] = 1
_KINDS[10, 5] = 1


def _distinct(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, and how often its most common one occurs."""
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order], kind="stable")]
    h, d = hashes[order], doc[order]
    new = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1])))) if len(h) else np.zeros(0, int)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, d[new], np.diff(np.append(new, len(h))))
    return np.bincount(d[new], minlength=n), most


def features(texts: list[str | None]) -> np.ndarray:
    """One row of FEATURES for each text; null and empty texts are all zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for begin, run in tx.slices(texts):
        w = tx.words(run)
        n, count = len(run), np.diff(w.first)
        some = np.maximum(count, 1)
        doc = np.repeat(np.arange(n), count)
        size = np.maximum(np.diff(w.origin) - 1, 1)
        kinds = np.stack([np.diff(np.concatenate(([0], np.cumsum(_KINDS[w.data, k])))[w.origin]) for k in range(6)], axis=1)
        kinds[:, 5] -= 1  # the line end between texts
        words, top = _distinct(w.hashes, doc, n)
        triples, triple_doc = tx.windows(w.hashes, w.first, 3)
        same = np.zeros(len(w.hashes), bool)
        same[1:] = (w.hashes[1:] == w.hashes[:-1]) & (doc[1:] == doc[:-1])
        lines = np.zeros(n)
        for i in np.flatnonzero(kinds[:, 5] > 0):
            split = run[i].split(b"\n")
            lines[i] = 1 - len(set(split)) / len(split)
        columns = (
            np.log1p(count), np.bincount(doc, w.end - w.start, n) / some, kinds[:, 0] / size,
            kinds[:, 1] / some, kinds[:, 2] / size, kinds[:, 3] / size, kinds[:, 4] / size, kinds[:, 5] / some, words / some,
            _distinct(triples, triple_doc, n)[0] / np.maximum(np.bincount(triple_doc, minlength=n), 1),
            top / some, np.bincount(doc, same, n) / some, lines,
        )
        out[begin : begin + n] = np.stack(columns, axis=1) * (count > 0)[:, None]
    return out


class AdditiveModel(NamedTuple):
    """Log-odds as a sum of table entries. ``cuts[j]`` are feature j's inner bin edges."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(x))))


def _cut(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """The best place to split a histogram in two, and what it gains (0: none)."""
    g, w, r = np.cumsum(gain), np.cumsum(weight), np.cumsum(rows)
    value = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    value = np.where((r[:-1] >= LEAF_ROWS) & (r[-1] - r[:-1] >= LEAF_ROWS), value, 0)
    at = int(np.argmax(value)) if len(value) else 0
    return (float(value[at]), at + 1) if len(value) else (0.0, 0)


def _tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of at most 2^depth leaves over one feature's bins, as a value for each bin."""
    value, at = _cut(gain, weight, rows)
    if not depth or value <= 1e-9:
        return np.full(len(gain), gain.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gain[s], weight[s], rows[s], depth - 1) for s in (slice(at), slice(at, None))])


def _pair_tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that splits on the first feature, then each side on the second."""
    best = (0.0, np.zeros_like(gain))
    value, at = _cut(gain.sum(1), weight.sum(1), rows.sum(1))
    for at in {at, gain.shape[0] // 2} - {0}:
        out, total = np.zeros_like(gain), 0.0
        for side in (slice(at), slice(at, None)):
            sums = [m[side].sum(0) for m in (gain, weight, rows)]
            total += _cut(*sums)[0]
            out[side] = _tree(*sums, depth=1)
        if total > best[0]:
            best = (total, out)
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables to 0/1 labels. Without rows every score is 0.5."""
    positive = (y.sum() + 1) / (len(y) + 2)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(positive / (1 - positive))), cuts, np.zeros((x.shape[1], BINS)), [], np.zeros((0, BINS, BINS)))
    bins = model.bins(x)
    odds = model.log_odds(bins)

    def histogram(at: np.ndarray, size: int):
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size), np.bincount(at, minlength=size)

    for _ in range(ROUNDS):
        for j in range(x.shape[1]):
            step = RATE * _tree(*histogram(bins[:, j], BINS))
            model.tables[j] += step
            odds += step[bins[:, j]]
    square = lambda a, b: [h.reshape(BINS, BINS) for h in histogram(bins[:, a] * BINS + bins[:, b], BINS * BINS)]
    gains = {pair: _pair_tree(*square(*pair))[0] for pair in combinations(range(x.shape[1]), 2)} if len(y) else {}
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model = model._replace(pairs=pairs, pair_tables=np.zeros((len(pairs), BINS, BINS)))
    for _ in range(ROUNDS // 2):
        for k, (a, b) in enumerate(pairs):
            step = RATE * _pair_tree(*square(a, b))[1]
            model.pair_tables[k] += step
            odds += step[bins[:, a], bins[:, b]]
    return model


def fit_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents; their features are computed on the executors."""
    sample = labelled_sample(docs, labels, label, rows)
    known = sample.select("id", "label").toPandas()
    made = scored(sample, "f array<double>", lambda texts: {"f": list(features(texts))}, "id").toPandas()
    made = made.merge(known.drop_duplicates("id"), on="id").sort_values("id", kind="stable")
    x = np.stack(made["f"]) if len(made) else np.zeros((0, len(FEATURES)))
    return fit(x, made["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row: the chance, 0 to 1, that the text is good.

    Null, empty and white-space texts get the score of a text without words.
    """
    return scored(docs, "score double", lambda texts: {"score": model.predict(features(texts))})
