"""Token ids of whole texts, put together from the cached ids of their parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Cached parts and ids of a task; the cache starts anew beyond either.
CACHED_PARTS, CACHED_IDS = 400_000, 4_000_000


class _Slots(dict):
    """Numbers parts as they are first asked for, and notes the new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, part: str) -> int:
        self.fresh.append(part)
        slot = self[part] = len(self)
        return slot


class TokenCache:
    """Encodes each distinct part of its texts once. Subclasses cut texts and encode parts."""

    def __init__(self):
        self._clear()

    def parts(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each part, and all ids in a row."""
        raise NotImplementedError

    def _clear(self) -> None:
        self.slots = _Slots()
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)  # of slot i - 1
        self.used = 0

    def _learn(self, parts: list[str]) -> None:
        sizes, flat = self.encode_parts(parts)
        n = len(self.slots) - len(parts)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while n + len(parts) + 1 > len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        self.ids[self.used : self.used + len(flat)] = flat
        self.ends[n + 1 : n + 1 + len(parts)] = self.used + np.cumsum(sizes)
        self.used += len(flat)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null is empty."""
        if len(self.slots) > CACHED_PARTS or self.used > CACHED_IDS:
            self._clear()
        slot = self.slots.__getitem__
        split = [self.parts(t) if t else [] for t in texts]
        places = [np.fromiter(map(slot, parts), np.int64, len(parts)) for parts in split]
        if self.slots.fresh:
            self._learn(self.slots.fresh)
            self.slots.fresh = []
        for at in places:
            begin, end = self.ends[at], self.ends[at + 1]
            size = end - begin
            total = np.cumsum(size)
            yield self.ids[np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + size, size)]
