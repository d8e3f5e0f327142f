"""Texts as flat numpy arrays, so that per-word work runs on whole batches.

Words are maximal runs of bytes other than ASCII white space (space, tab to
carriage return). Each gets a 64-bit hash: a sum of random byte values
weighted by powers of an odd base, taken from one running sum over the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Bytes of text whose arrays are alive at once; longer documents are taken alone.
SLICE_BYTES = 1 << 19

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[WHITE] = 0
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; 0 for white space."""
    return _VALUES


def powers(n: int) -> np.ndarray:
    return _power_table(_BASE, n)


def inverse_powers(n: int) -> np.ndarray:
    return _power_table(pow(_BASE, -1, 1 << 64), n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """The words of some texts. ``first[i]:first[i+1]`` are text i's words;
    ``start`` and ``end`` are byte places in ``data``, text i's bytes beginning at ``origin[i]``."""

    data: np.ndarray
    origin: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of at most SLICE_BYTES (or one longer text), with the first one's index."""
    begin, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if text else b""
        if run and size + len(raw) + 1 > SLICE_BYTES:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield begin, run


def words(texts: list[bytes], lower: bool = False) -> Words:
    """Split and hash the words of encoded texts; ``lower`` folds A-Z first."""
    joined = b"\n" + b"\n".join(texts) + b"\n"
    if lower:
        joined = joined.translate(_LOWER)
    data = np.frombuffer(joined, np.uint8)
    white = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    sums = np.cumsum(_VALUES[data] * powers(len(data)), dtype=np.uint64)
    hashes = mix((sums[end - 1] - sums[start - 1]) * inverse_powers(len(data))[start])
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    origin = np.concatenate(([1], 1 + np.cumsum(sizes)))
    return Words(data, origin, np.searchsorted(start, origin), start, end, hashes)


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` neighbouring words inside one text.

    Returns the run hashes and each run's text. A text with fewer words (but
    at least one) gives one run: its whole sequence.
    """
    count = np.diff(first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    doc = np.repeat(np.arange(len(count)), runs)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][doc]
    short = count[doc] < width
    out = np.zeros(len(doc), np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    for k in range(width):
        word = padded[at + k]
        if short.any():
            word = np.where(short & (k >= count[doc]), np.uint64(0), word)
        out = out * np.uint64(_BASE) + word
    return mix(out + (count[doc] * short).astype(np.uint64)), doc


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))
