"""Toxicity scores from a bidirectional gated recurrent network with attention.

Each word enters as two kinds of input, both learned from labelled documents:
what the word itself tells (its log-odds of standing in toxic documents), and
what its characters tell (the mean and the largest log-odds of its 4-byte
pieces), so that unseen forms of a known word still count. The network reads
overlapping windows of a text in both directions, attention pools the states
of a window, and a text is as toxic as its worst window.

Trained with numpy by backpropagation through time. Only whole documents are
labelled, so training alternates: find the worst window of each document
under the current network, then learn from those.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sortwright.llm import text as tx
from sortwright.llm.labelled import labelled_sample, scored

#: Labelled documents that a model is fitted on.
SAMPLE_ROWS = 6_000
WINDOW, STRIDE, HIDDEN, INPUTS = 32, 16, 8, 4
WORD_BUCKETS, PIECE_BUCKETS = 1 << 18, 1 << 16
TURNS, EPOCHS, BATCH, RATE = 3, 6, 128, 0.01
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 2048, 100_000


class Evidence(NamedTuple):
    """Toxic and other documents that hold each hashed word or piece."""

    toxic: np.ndarray
    other: np.ndarray
    documents: tuple[int, int]

    def log_odds(self, at: np.ndarray, own: int | None = None) -> np.ndarray:
        """Log-odds per bucket; a training document (``own`` label) leaves itself out."""
        t = self.toxic[at] - (own == 1)
        o = self.other[at] - (own == 0)
        a, b = self.documents
        rate = a / max(1, a + b)
        expected = 2.0  # documents' worth of belief that a word tells nothing
        return np.log((t + expected * rate) / (t + o + expected) / max(rate, 1e-9) + 1e-3).astype(np.float32)


def _word_inputs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges of texts, buckets of words and pieces, and each word's first piece and piece count."""
    w = tx.words(texts, lower=True)
    values = tx.byte_values()[w.data]
    piece = np.zeros(len(values), np.uint64)
    for k in range(4):
        piece[: max(0, len(piece) - k)] += values[k:] * np.uint64(0x9E3779B97F4A7C15 + 0x632BE59BD9B4E01A * k & (1 << 64) - 1)
    piece = (tx.mix(piece) % np.uint64(PIECE_BUCKETS)).astype(np.int64)
    # pieces begin at the white space before a word and end with the one after it
    return w.first, (w.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), piece, w.start - 1, w.end - w.start - 1


def _inputs(word: np.ndarray, piece_odds: np.ndarray, begin: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """INPUTS values for each word from its own log-odds and those of all byte places."""
    out = np.zeros((len(word), INPUTS), np.float32)
    out[:, 0] = word
    long = np.flatnonzero(pieces > 0)
    if len(long):
        cuts = np.stack((begin[long], begin[long] + pieces[long]), axis=1).ravel()
        odds = np.append(piece_odds, np.float32(0))
        out[long, 1] = np.add.reduceat(odds, cuts)[::2] / pieces[long]
        out[long, 2] = np.maximum.reduceat(odds, cuts)[::2]
    out[:, 3] = np.minimum(out[:, 0], 0) + out[:, 1]
    return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows, and the text of each.

    A text's last window ends with it. Shorter texts fill up with -1.
    """
    count = np.diff(first)
    number = np.where(count > 0, np.maximum(0, -(-(count - WINDOW) // STRIDE)) + 1, 0)
    doc = np.repeat(np.arange(len(count)), number)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
    start = np.minimum(turn * STRIDE, np.maximum(0, count[doc] - WINDOW))
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < count[doc][:, None], place + first[:-1][doc][:, None], -1), doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two recurrent readers, attention over both readers' states, one output."""

    def __init__(self, seed: int = 3):
        r = np.random.default_rng(seed)
        draw = lambda *s: (r.standard_normal(s) / np.sqrt(s[0])).astype(np.float32)
        h = HIDDEN
        self.p = {f"{k}{d}": v for d in "fb" for k, v in (("W", draw(INPUTS, 3 * h)), ("U", draw(h, 3 * h)), ("b", np.zeros(3 * h, np.float32)))}
        self.p |= {"attend": draw(2 * h), "out": draw(2 * h), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States (time, hidden, window) for inputs (gate, time, window) already weighed by W.

        Windows lie along the last axis, so every step works on long rows.
        """
        u, n = np.ascontiguousarray(self.p["U" + side].T), HIDDEN
        length, count = x.shape[1:]
        state = np.zeros((n, count), np.float32)
        states = np.empty((length, n, count), np.float32)
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            own = u @ state
            gates = own[: 2 * n] + x[: 2 * n, t]
            np.negative(gates, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            new = gates[n:] * own[2 * n :]
            new += x[2 * n :, t]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, state, gates, new, own[2 * n :]))
            state = np.add(new, gates[:n] * (state - new), out=states[t])
        return states

    def logits(self, weighed: tuple[np.ndarray, np.ndarray], keep: list | None = None) -> np.ndarray:
        traces = ([], []) if keep is not None else (None, None)
        halves = [self._read(x, s, k) for x, s, k in zip(weighed, "fb", traces)]
        attend = self.p["attend"].reshape(2, HIDDEN)
        appeal = attend[0] @ halves[0] + attend[1] @ halves[1]
        share = np.exp(appeal - appeal.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.concatenate([np.einsum("tb,thb->hb", share, h) for h in halves])
        if keep is not None:
            keep.extend((traces, np.concatenate(halves, axis=1), share, pooled))
        return self.p["out"] @ pooled + self.p["bias"][0]

    def weigh(self, x: np.ndarray) -> list[np.ndarray]:
        """Inputs (..., INPUTS) as gate inputs (gate, ...) of each reader."""
        return [np.moveaxis(x @ self.p["W" + s] + self.p["b" + s], -1, 0) for s in "fb"]

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss, for inputs x (time, window, INPUTS) with labels y."""
        p, n, keep = self.p, HIDDEN, []
        error = ((_sigmoid(self.logits(self.weigh(x), keep)) - y) * weight / weight.sum()).astype(np.float32)
        traces, states, share, pooled = keep
        grad = {"out": pooled @ error, "bias": error.sum(keepdims=True)}
        to_pooled = p["out"][:, None] * error
        to_share = np.einsum("hb,thb->tb", to_pooled, states)
        to_appeal = share * (to_share - (share * to_share).sum(axis=0))
        grad["attend"] = np.einsum("tb,thb->h", to_appeal, states)
        to_states = share[:, None] * to_pooled + to_appeal[:, None] * p["attend"][:, None]
        for side, trace, half in zip("fb", traces, (slice(n), slice(n, None))):
            u, back = p["U" + side], np.zeros((n, x.shape[1]), np.float32)
            to_x, to_u = np.zeros((len(x), 3 * n, x.shape[1]), np.float32), np.zeros_like(u)
            for t, state, gates, new, own in reversed(trace):
                back = back + to_states[t, half]
                z, r = gates[:n], gates[n:]
                to_new = back * (1 - z) * (1 - new * new)
                to_z = back * (state - new) * z * (1 - z)
                to_r = to_new * own * r * (1 - r)
                to_x[t] = np.concatenate((to_z, to_r, to_new))
                inner = np.concatenate((to_z, to_r, to_new * r))
                to_u += state @ inner.T
                back = back * z + u @ inner
            grad |= {"U" + side: to_u, "W" + side: np.einsum("tbi,tgb->ig", x, to_x, optimize=True), "b" + side: to_x.sum(axis=(0, 2))}
        return grad

    def train(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> None:
        """EPOCHS of Adam over windows x (window, time, input)."""
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(y))
            for at in range(0, len(y), BATCH):
                rows, step = order[at : at + BATCH], step + 1
                for k, g in self.gradients(x[rows].transpose(1, 0, 2), y[rows], weight[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.p[k] = self.p[k] - RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)

    def worst(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's highest logit over all windows, its window's words, and the texts that have words."""
        place, doc = windows(first)
        if not len(doc):
            return np.zeros(0), place, doc
        rows = np.concatenate((inputs, np.zeros((1, INPUTS), np.float32)))  # -1: a neutral word
        turned = np.ascontiguousarray(rows.T)
        weighed = [self.p["W" + s].T @ turned + self.p["b" + s][:, None] for s in "fb"]
        found = np.concatenate(
            [self.logits(tuple(w[:, place[i : i + _WINDOWS_AT_ONCE].T] for w in weighed)) for i in range(0, len(doc), _WINDOWS_AT_ONCE)]
        )
        order = np.lexsort((-found, doc))
        top = order[np.concatenate(([True], doc[order][1:] != doc[order][:-1]))]
        return found[top], place[top], doc[top]


class ToxicityModel(NamedTuple):
    words: np.ndarray
    pieces: np.ndarray
    network: Network | None

    def predict(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros(len(texts))
        if self.network is None:
            return out
        for begin, run in tx.slices(texts):
            first, word, piece, start, count = _word_inputs(run)
            inputs = _inputs(self.words[word], self.pieces[piece], start, count)
            logit, _, doc = self.network.worst(inputs, first)
            out[begin + doc] = _sigmoid(logit)
        return out


def _count(sets: list[np.ndarray], y: np.ndarray, buckets: int) -> Evidence:
    counts = [np.zeros(buckets, np.float32) for _ in range(2)]
    for own, label in zip(sets, y):
        counts[int(label)][own] += 1
    return Evidence(counts[1], counts[0], (int(y.sum()), int(len(y) - y.sum())))


def fit(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Fit on labelled texts with words. If these don't hold both labels, every text scores 0."""
    worded = [i for i, t in enumerate(texts) if t and t.strip(" \t\n\v\f\r")]
    texts, y = [texts[i] for i in worded], np.asarray(labels, float)[worded]
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(0, np.float32), np.zeros(0, np.float32), None)
    narrow = (np.int64, np.uint32, np.uint16, np.int32, np.int32)
    parts = [[x.astype(k) for x, k in zip(_word_inputs([(t or "").encode("utf-8", "replace")]), narrow)] for t in texts]
    covered = [np.unique(p[2]) for p in parts]
    words = _count([np.unique(p[1]) for p in parts], y, WORD_BUCKETS)
    pieces = _count(covered, y, PIECE_BUCKETS)
    inputs = [_inputs(words.log_odds(p[1], int(k)), pieces.log_odds(p[2], int(k)), p[3], p[4]) for p, k in zip(parts, y)]
    del parts, covered
    rng, network = np.random.default_rng(5), Network()
    ends = np.cumsum([len(x) for x in inputs])
    groups = np.split(np.arange(len(inputs)), np.flatnonzero(np.diff(ends // _WORDS_AT_ONCE)) + 1)
    # to begin with, the worst window is around the word whose inputs tell most
    x, label = [], []
    for own, k in zip(inputs, y):
        if len(own):
            rows = np.concatenate((own, np.zeros((1, INPUTS), np.float32)))
            at = int(np.argmax(rows[:-1, 0] + rows[:-1, 1]))
            for middle in (at, int(rng.integers(len(rows) - 1))) if k == 0 else (at,):
                begin = max(0, min(middle - int(rng.integers(WINDOW)), len(rows) - 1 - WINDOW))
                place = np.arange(begin, begin + WINDOW)
                x.append(rows[np.where(place < len(rows) - 1, place, -1)])
                label.append(k)
    x, label = np.stack(x), np.array(label)
    for turn in range(TURNS):
        weight = np.where(label == 1, min(4.0, (label == 0).sum() / max(1, label.sum())), 1.0)
        network.train(x, label, weight, rng)
        if turn + 1 < TURNS:
            x, label = [x[label == 0][::4]], [label[label == 0][::4]]
            for own in groups:
                some = np.concatenate([inputs[i] for i in own])
                _, place, doc = network.worst(some, np.concatenate(([0], np.cumsum([len(inputs[i]) for i in own]))))
                x.append(np.concatenate((some, np.zeros((1, INPUTS), np.float32)))[place])
                label.append(y[own][doc])
            x, label = np.concatenate(x), np.concatenate(label)
    buckets = np.arange(WORD_BUCKETS), np.arange(PIECE_BUCKETS)
    return ToxicityModel(words.log_odds(buckets[0]), pieces.log_odds(buckets[1]), network)


def fit_documents(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents."""
    sample = labelled_sample(docs, labels, label, rows).toPandas().sort_values(["id", "text"])
    return fit(list(sample["text"]), sample["label"].to_numpy())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row: 0 to 1, higher if likelier toxic; texts without words score 0."""
    return scored(docs, "score double", lambda texts: {"score": model.predict(texts)})
