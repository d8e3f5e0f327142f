"""Remove passages that an earlier document already has, by content-defined chunking.

A gear rolling hash over the last 16 bytes decides at which words a text may
be cut, so equal passages are cut alike wherever they stand and whatever was
inserted before them. A chunk runs from a cut to the first cut at least
``min_words`` later. Chunks start at every cut and so overlap: an equal
passage is covered from its first cut to its last, and nothing shorter than
``min_words`` can count as a repeat. Chunks are compared by a digest of two
independent hashes, since a false match would cut text that nobody else has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortwright.llm import text as tx
from sortwright.llm.exchange import Shared, with_shared_hashes

MIN_WORDS = 30
#: Share of words before which a text may be cut.
CUT_RATE = 0.5
_WINDOW = 16
_GEAR = np.random.default_rng(8).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: h = 2 * h + gear[byte], in 16 bits.

    Bits shifted out are gone, so only the last 16 bytes count and the sum
    can be built by doubling instead of byte after byte.
    """
    h = _GEAR[data]
    step = 1
    while step < _WINDOW:
        h[step:] += h[:-step] << np.uint16(step)
        step *= 2
    return h


def chunks(texts: list[bytes], min_words: int) -> tuple[tx.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts`` and, for each chunk, its digest (64 and 32 bits), first word and end word."""
    w = tx.words(texts)
    doc_start = np.repeat(w.origin[:-1], np.diff(w.first))
    cut = gear_hash(w.data)[w.start - 1] < int(CUT_RATE * (1 << 16))
    cut &= w.start - doc_start >= _WINDOW  # before that the hash still holds the text before
    filled = np.diff(w.first) > 0
    cut[w.first[:-1][filled]] = True
    places = np.flatnonzero(cut)
    ends = np.union1d(places, w.first[1:])
    doc_end = np.repeat(w.first[1:], np.diff(w.first))[places]
    at = np.searchsorted(ends, places + min_words)
    end = ends[np.minimum(at, len(ends) - 1)] if len(ends) else places
    whole = (places + min_words <= doc_end) & (end <= doc_end)
    first, end = places[whole], end[whole]
    digest = _digests(w.hashes, first, end)
    check = (_digests(tx.mix(w.hashes + np.uint64(1)), first, end) >> np.uint64(32)).astype(np.uint32)
    return w, digest, check, first, end


def _digests(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of words, taken from one running sum."""
    n = len(words) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * tx.powers(n - 1), dtype=np.uint64)))
    return tx.mix((sums[end] - sums[first]) * tx.inverse_powers(n)[first] + (end - first).astype(np.uint64))


def _without(raw: bytes, w: tx.Words, doc: int, repeated: np.ndarray) -> str:
    """A text without its repeated words and the white space after them."""
    begin, stop = w.first[doc], w.first[doc + 1]
    flags = np.concatenate(([False], repeated[begin:stop], [False]))
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    starts = np.append(w.start[begin:stop] - w.origin[doc], len(raw))
    kept, last = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(raw[last : starts[a]])
        last = starts[b]
    return b"".join([*kept, raw[last:]]).decode("utf-8", "replace")


def without_repeats(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``removed_words`` (long).

    The first text in table order keeps a passage; later documents, and later
    places in the same document, lose it. A later copy of a whole text becomes
    empty. Null, empty and short texts stay as they are, with 0 removed. Every
    row and column is kept; a column named ``removed_words`` is replaced.
    """
    docs = docs.drop("removed_words")
    # the text comes last in a renamed column, so other columns may have any names and types
    kept = [c for c in docs.columns if c != text_col]
    schema = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept))
    plain = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)), F.col(f"`{text_col}`").alias("text"))

    def all_chunks(rows: pa.Table):
        digests, checks = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
        for _, run in tx.slices(rows["text"].to_pylist()):
            _, digest, check, _, _ = chunks(run, min_words)
            digests.append(digest)
            checks.append(check)
        return np.concatenate(digests), np.concatenate(checks)

    def finish(rows: pa.Table, shared: Shared) -> pa.Table:
        texts = rows["text"].to_pylist()
        removed = np.zeros(len(texts), np.int64)
        if len(shared.keys):
            taken = shared.earlier.copy()
            for begin, run in tx.slices(texts):
                w, digest, check, first, end = chunks(run, min_words)
                _, at, hit = shared.find(digest, check)
                places = np.flatnonzero(hit)
                _, fresh = np.unique(at[places], return_index=True)
                again = taken[at[places]]
                repeat = np.ones(len(places), bool)
                repeat[fresh] = again[fresh]
                taken[at[places]] = True
                places = places[repeat]
                depth = np.zeros(len(w.hashes) + 1, np.int64)
                np.add.at(depth, first[places], 1)
                np.add.at(depth, end[places], -1)
                repeated = np.cumsum(depth)[:-1] > 0
                counts = np.diff(np.concatenate(([0], np.cumsum(repeated)))[w.first])
                for doc in np.flatnonzero(counts):
                    texts[begin + doc] = _without(run[doc], w, doc, repeated)
                    removed[begin + doc] = counts[doc]
        return rows.set_column(rows.column_names.index("text"), "text", pa.array(texts, pa.string())).append_column(
            "removed_words", pa.array(removed)
        )

    result = f"{schema}{', ' * bool(kept)}text string, removed_words long"
    out = with_shared_hashes(plain, "text", all_chunks, finish, result, checked=True)
    named = {c: F.col(f"c{i}") for i, c in enumerate(kept)} | {text_col: F.col("text")}
    return out.select(*(named[c].alias(c) for c in docs.columns), "removed_words")
