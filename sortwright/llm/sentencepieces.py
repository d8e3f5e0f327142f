"""Encode and decode whole tables with a SentencePiece model, as its own library does.

A text falls into parts that start at white space; no piece reaches across.
Distinct parts of equal length advance together, character by character, in
one dynamic programme: all substrings that end at a character are looked up at
once by hash among the sorted piece keys, and the best way to get there is kept
as a backpointer.

* Unigram models keep the ending with the highest sum of scores (Viterbi).
* BPE models merge by rank, which no sum of scores reproduces. Their result is
  the one sequence in which no merge would have crossed a border between
  neighbours, so an ending is kept if it stands beside the piece before it.

Merge rules are unrolled one by one only to build the tables, for runs of white
space and for parts of over LONGEST characters.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortwright.llm import text as tx
from sortwright.llm.cache import TokenCache
from sortwright.session import in_small_batches

SPACE = "▁"
LONGEST = 48
_PART = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Texts encoded at once, so that many new parts advance together; texts decoded at once; parts that advance together.
_TEXTS, _DECODED, _ROWS = 1024, 256, 16_384
_NONE = np.int64(1) << 40
#: Added to a character that no piece covers, to stand for it among piece ids.
_UNKNOWN = 1 << 24
_BITMAP_SHIFT = np.uint64(64 - 22)


class Pieces:
    """A model's pieces as arrays, read once and sent to every task."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as model

        proto = model.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        kind = model.ModelProto.SentencePiece
        spec, rules = proto.trainer_spec, proto.normalizer_spec
        if spec.model_type not in (spec.UNIGRAM, spec.BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only unigram and BPE models that leave texts as they are")
        self.bpe = spec.model_type == spec.BPE
        self.prefix = rules.add_dummy_prefix
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.score = np.array([p.score for p in proto.pieces])
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        self.plain = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else b"" if p.type == kind.CONTROL else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        self.length = np.array([len(p.piece) for p in proto.pieces])
        names = list(self.ids)
        keys = np.array([_key(n) for n in names], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array([self.ids[n] for n in names], np.int64)[order]
        #: Whether any key begins with these bits: most substrings are no pieces and go no further.
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.keys >> _BITMAP_SHIFT] = True
        self.longest = max(map(len, names))
        self.low = min(self.score[list(self.ids.values())]) - 10
        # what a piece adds to a path: BPE only asks whether it can be made at all
        self.worth = self.score
        if self.bpe:
            self._unroll(names)
            self.worth = np.where((self.rank >= 0) | (self.length == 1), 0.0, -np.inf)
            self.low = 0.0

    def _unroll(self, names: list[str]) -> None:
        """Each piece's rank and the last merge that makes it."""
        by_score = sorted(names, key=lambda n: -self.score[self.ids[n]])
        self.rank = np.full(len(self.score), -1, np.int64)
        self.left, self.right = np.full(len(self.score), -1), np.full(len(self.score), -1)
        made = []
        for rank, name in enumerate(by_score):
            if len(name) > 1:
                end, merge = self.merged(name)
                if len(end) == 1:
                    i = self.ids[name]
                    self.rank[i], self.left[i], self.right[i] = rank, self.ids[merge[0]], self.ids[merge[1]]
                    made.append((self.left[i] << 32 | self.right[i], rank))
        pairs = np.array(sorted(made), np.int64).reshape(-1, 2)
        self.pair, self.pair_rank = pairs[:, 0], pairs[:, 1]

    def merged(self, part: str) -> tuple[list[str], tuple[str, str]]:
        """A part merged pair by pair, highest score and then leftmost first, and the last merge."""
        text, after, before = list(part), [*range(1, len(part)), -1], [*range(-1, len(part) - 1)]
        last, agenda = ("", ""), []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j >= 0 and (k := self.ids.get(text[i] + text[j])) is not None:
                heapq.heappush(agenda, (-self.score[k], i, j, text[i], text[j]))

        for i in range(len(part)):
            offer(i)
        while agenda:
            _, i, j, a, b = heapq.heappop(agenda)
            if text[i] != a or text[j] != b or after[i] != j:
                continue
            text[i], text[j], last = a + b, "", (a, b)
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [t for t in text if t], last

    def stand(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each piece ``b`` stays apart from the piece ``a`` before it.

        Merges are undone from the latest on; two parts that touch must not
        have had a merge due before the ones that were made.
        """
        fine = np.ones(len(a), bool)
        live = np.flatnonzero((a < _UNKNOWN) & (b < _UNKNOWN) & (a >= 0))
        a, b, limit = a[live], b[live], np.full(len(live), _NONE)
        while len(live):
            key = a << 32 | b
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            crossed = (self.pair[at] == key) & (self.pair_rank[at] < limit)
            fine[live[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~crossed & ((ra >= 0) | (rb >= 0))
            live, a, b, ra, rb = live[go], a[go], b[go], ra[go], rb[go]
            first = ra > rb
            limit = np.where(first, ra, rb + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return fine


def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of characters: running sums and weights that give every substring's hash."""
    n = codes.shape[1] + 1
    sums = np.zeros((len(codes), n), np.uint64)
    np.cumsum(tx.mix(codes + np.uint64(1)) * tx.powers(n)[:-1], axis=1, out=sums[:, 1:])
    return sums, tx.inverse_powers(n)


def _key(piece: str) -> int:
    sums, _ = _sums(np.array([[ord(c) for c in piece]], np.uint64))
    return int(sums[0, -1])


class PieceCache(TokenCache):
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        super().__init__()

    def parts(self, text: str) -> list[str]:
        return _PART.findall(SPACE * self.pieces.prefix + text.replace(" ", SPACE))

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = [[]] * len(parts)
        equal: dict[int, list[int]] = {}
        for i, part in enumerate(parts):
            if self.pieces.bpe and (len(part) > LONGEST or part.startswith(SPACE * 2)):
                found[i] = [self.pieces.ids.get(p, _UNKNOWN + ord(p[0])) for p in self.pieces.merged(part)[0]]
            else:
                equal.setdefault(len(part), []).append(i)
        for length, every in equal.items():
            for at in range(0, len(every), _ROWS):
                rows = every[at : at + _ROWS]
                for i, ids in zip(rows, self._advance([parts[i] for i in rows], length)):
                    found[i] = ids
        found = [self._spelled(ids) if max(ids) >= _UNKNOWN else ids for ids in found]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter((x for ids in found for x in ids), np.uint32, int(sizes.sum()))

    def _spelled(self, ids: list[int]) -> list[int]:
        """Characters without a piece as their bytes, or as one unknown piece for each run."""
        out: list[int] = []
        for i in ids:
            if i < _UNKNOWN:
                out.append(i)
            elif self.pieces.bytes:
                out += [self.pieces.bytes[b] for b in chr(i - _UNKNOWN).encode("utf-8", "replace")]
            elif not out or out[-1] != self.pieces.unknown:
                out.append(self.pieces.unknown)
        return out

    def _advance(self, parts: list[str], length: int) -> list[list[int]]:
        p, n = self.pieces, len(parts)
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, length).astype(np.uint64)
        sums, inverse = _sums(codes)
        last = np.full((n, length + 1), -1, np.int64)
        total = np.full((n, length + 1), -np.inf)
        total[:, 0] = 0
        for end in range(1, length + 1):
            begin = np.arange(max(0, end - p.longest), end)
            key = (sums[:, end, None] - sums[:, begin]) * inverse[begin]
            row, k = np.nonzero(p.likely[key >> _BITMAP_SHIFT])
            key = key[row, k]
            at = np.minimum(np.searchsorted(p.keys, key), len(p.keys) - 1)
            hit = p.keys[at] == key
            row, k, piece = row[hit], k[hit], p.key_ids[at[hit]]
            alone = np.ones(n, bool)  # a character that no piece covers
            alone[row[k == len(begin) - 1]] = False
            alone = np.flatnonzero(alone)
            worth = np.concatenate((p.worth[piece], np.full(len(alone), p.low)))
            piece = np.concatenate((piece, codes[alone, end - 1].astype(np.int64) + _UNKNOWN))
            row, k = np.concatenate((row, alone)), np.concatenate((k, np.full(len(alone), len(begin) - 1)))
            worth += total[row, begin[k]]
            if p.bpe:
                fine = np.isfinite(worth)
                row, k, piece, worth = row[fine], k[fine], piece[fine], worth[fine]
                pair, at = np.unique(last[row, begin[k]] << 32 | piece, return_inverse=True)
                fine = p.stand(pair >> 32, pair & 0xFFFFFFFF)[at]
                row, k, piece, worth = row[fine], k[fine], piece[fine], worth[fine]
            score = np.full((n, len(begin)), -np.inf)
            ending = np.full((n, len(begin)), -1, np.int64)
            score[row, k], ending[row, k] = worth, piece
            best = score.argmax(axis=1)
            every = np.arange(n)
            total[:, end], last[:, end] = score[every, best], ending[every, best]
        out: list[list[int]] = [[] for _ in parts]
        for i, ends in enumerate(last.tolist()):
            at = length
            while at:
                piece = ends[at]
                out[i].append(piece)
                at -= int(p.length[piece]) if piece < _UNKNOWN else 1
            out[i].reverse()
        return out


def _with_column(docs: DataFrame, source: str, name: str, kind: str, rows: int, make) -> DataFrame:
    """``docs`` with ``source`` replaced by a column made from it, ``rows`` at a time."""
    kept = [c for c in docs.columns if c not in (source, name)]
    df = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{source}`").alias("_source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                yield pa.record_batch([*part.columns[:-1], convert(part.columns[-1])], names=[*kept, name])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return in_small_batches(df).mapInArrow(run, ", ".join([*fields, f"`{name}` {kind}"]))


def encoded(docs: DataFrame, pieces: Pieces, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of int) in place of the text; null texts have null ids, empty ones none."""

    def make():
        cache = PieceCache(pieces)

        def convert(column: pa.Array) -> pa.Array:
            ids = list(cache.encode(column.to_pylist()))
            ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            null = np.append(column.is_null().to_numpy(zero_copy_only=False), False)
            return pa.ListArray.from_arrays(pa.array(ends, mask=null), pa.array(flat))

        return convert

    return _with_column(docs, text_col, "ids", "array<int>", _TEXTS, make)


def decoding(pieces: Pieces) -> Callable[..., Column]:
    """A column function from ids (array of int) to their text.

    Null ids give null. Broken byte sequences become U+FFFD.
    """

    @F.arrow_udf("string")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size = np.array([len(p) for p in pieces.plain])
        start, plain = np.cumsum(size) - size, np.frombuffer(b"".join(pieces.plain), np.uint8)

        def convert(column: pa.Array) -> pa.Array:
            borders = column.offsets.to_numpy()
            ids = column.values.to_numpy(zero_copy_only=False)[borders[0] : borders[-1]]
            sizes = size[ids]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            data = plain[np.repeat(start[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
            ends = ends[borders - borders[0]]
            if pieces.prefix:  # the space that encoding put before each text
                first = ends[:-1][ends[1:] > ends[:-1]]
                first = first[data[first] == ord(" ")]
                data = np.delete(data, first)
                ends = ends - np.searchsorted(first, ends)
            null = np.packbits(column.is_valid().to_numpy(zero_copy_only=False), bitorder="little")
            buffers = [pa.py_buffer(null), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
            texts = pa.Array.from_buffers(pa.string(), len(column), buffers)
            try:
                texts.validate(full=True)
            except pa.ArrowInvalid:  # ids that spell broken characters
                raw = pa.Array.from_buffers(pa.binary(), len(column), buffers).to_pylist()
                texts = pa.array([None if t is None else t.decode("utf-8", "replace") for t in raw], pa.string())
            return texts

        for column in columns:
            parts = [convert(column.slice(at, _DECODED)) for at in range(0, len(column), _DECODED)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return text


def decoded(docs: DataFrame, pieces: Pieces, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``text`` in place of the ids (see :func:`decoding`)."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (ids_col, "text")]
    return docs.select(*kept, decoding(pieces)(F.col(f"`{ids_col}`")).alias("text"))
