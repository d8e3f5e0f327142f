"""Pack tokenised documents into training sequences of fixed length.

Tokenising: the tokenizer treats text between white space independently, so
each distinct word is encoded once per task and documents are put together
from the cached ids.

Packing: bounded-space online best fit. A task keeps a fixed number of open
sequences, found through a bitset in which bit f is set while some open
sequence has f places free: the lowest set bit from a piece's length on is the
best fit. When too many are open, the fullest closes. Pieces come longest
first, in groups that are large enough to fill their sequences. A task packs
one group after another and takes along what is still open, so the number of
tasks follows the cluster and not the tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortwright.llm.cache import TokenCache
from sortwright.session import in_small_batches, parallelism, written_table

CAPACITY = 4096
#: Sequences that a task holds open.
OPEN_SEQUENCES = 1024
#: Sequences' worth of tokens that are packed longest first.
GROUP_SEQUENCES = 512
#: Texts tokenised together.
_TEXTS = 256


#: Lower-case letters that no normal form changes, and marks that end a word.
_PLAIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f"[{_PLAIN}]+")
_MARKS = re.compile(r"(?<=[a-z])[.,!]+(?=[ \n]|$)")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WordCache(TokenCache):
    """Words between spaces and line ends, by a public tokenizer file.

    Where the tokenizer folds case and parts marks from letters itself, that is
    done beforehand, which leaves fewer distinct words. Words of plain letters
    then go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): level.pre_tokenize_str(c)[0][0] for c in _PLAIN}
        self.folds = self._ids("ABC xyz.") == self._ids("abc") + self._ids("xyz") + self._ids(".")
        self.direct = all(self._ids(w) == self._model_ids(w) for w in (_PLAIN, _PLAIN[::-1]))
        super().__init__()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word.translate(self.letters))]

    def parts(self, text: str) -> list[str]:
        if self.folds and "<|" not in text:  # special tokens are told by their case
            text = _MARKS.sub(r" \g<0>", text.encode().translate(_LOWER).decode())
        return text.replace("\n", " ").split(" ")

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [self.direct and _PLAIN_WORD.fullmatch(p) is not None for p in parts]
        others = [p for p, direct in zip(parts, plain) if not direct]
        rest = iter(self.tokenizer.encode_batch(others, add_special_tokens=False))
        found = [self._model_ids(p) if direct else next(rest).ids for p, direct in zip(parts, plain)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter((x for ids in found for x in ids), np.uint32, int(sizes.sum()))


def pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    capacity: int = CAPACITY,
    with_ids: bool = True,
    keep: Sequence[str] = (),
    as_bytes: bool = False,
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens.

    Returns (id, piece, start, length, ids_crc32) and, if asked, ``ids``. Each
    document ends with ``end_id``, so null and empty texts give one piece of
    length 1. Only documents longer than ``capacity`` are cut. Ids may be null
    or repeated; of the other columns those in ``keep`` come along. ``tokenizer`` is a tokenizer file
    that every executor can read. With ``as_bytes``, a piece's ids are one binary value of 32-bit
    numbers, which Spark reads and shuffles in far less memory than an array; :func:`pack` unfolds it.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *[F.col(c).alias(f"kept_{c}") for c in keep])

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(tokenizer)
        for batch in batches:
            for begin in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(begin, _TEXTS)
                owner, number, start, length, crc, held = [], [], [], [], [], []
                for row, ids in enumerate(cache.encode(part["text"].to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for k, at in enumerate(range(0, len(ids), capacity)):
                        piece = ids[at : at + capacity]
                        owner.append(row)
                        number.append(k)
                        start.append(at)
                        length.append(len(piece))
                        crc.append(zlib.crc32(piece.tobytes()))
                        if with_ids:
                            held.append(piece.tobytes() if as_bytes else piece.astype(np.int32))
                columns = {
                    "id": part["id"].take(pa.array(owner, pa.int64())),
                    "piece": pa.array(number, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(held, pa.binary() if as_bytes else pa.list_(pa.int32()))
                columns |= {c: part[f"kept_{c}"].take(pa.array(owner, pa.int64())) for c in keep}
                yield pa.record_batch(columns)

    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + f", ids {'binary' if as_bytes else 'array<int>'}" * with_ids
    schema += "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return in_small_batches(source).mapInArrow(tokenised, schema).withColumnRenamed("id", id_col)


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, capacity: int, limit: int, numbers: Iterator[int] | None = None):
        self.capacity, self.limit = capacity, limit
        self.numbers = count() if numbers is None else numbers
        self.free = 0  # bit f: a sequence with f places free is open
        self.by_free: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        at = self.by_free[free]
        sequence = at.pop()
        if not at:
            del self.by_free[free]
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset there."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, next(self.numbers)
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.capacity - free


def _unfolded(values: pa.Array) -> pa.Array:
    """Binary values of 32-bit numbers as lists, on the same memory."""
    if not len(values):
        return pa.array([], pa.list_(pa.int32()))
    _, ends, numbers = values.cast(pa.binary()).buffers()
    ends = np.frombuffer(ends, np.int32)[values.offset : values.offset + len(values) + 1] // 4
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, numbers]))


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    open_sequences: int = OPEN_SEQUENCES,
    group_sequences: int = GROUP_SEQUENCES,
    alike: str | None = None,
    unfold: str | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to rows with a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie side by side from offset 0. All rows and other
    columns are kept; an empty table stays empty. The pieces of a sequence agree
    in the column ``alike``, if one is named. The column ``unfold`` holds ids as
    bytes (see :func:`pieces`) and becomes an array.
    """
    pieces = written_table(pieces.drop("sequence_id", "offset"), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * group_sequences)))
    tasks = min(groups, parallelism(pieces.sparkSession))
    # rows are dealt by their place in the written table, so that equal rows spread too
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    rows = pieces.select(group.alias("group"), F.struct("*").alias("row"))
    dealt = rows.repartitionById(tasks, F.pmod("group", F.lit(tasks)).cast("int")).sortWithinPartitions("group", F.desc("row.length")).select("row.*")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count()
        bins = defaultdict(lambda: OpenSequences(capacity, open_sequences, numbers))
        base = TaskContext.get().partitionId() << 32
        for batch in batches:
            kinds = batch[alike].to_pylist() if alike else repeat(None)
            placed = np.array([bins[kind].place(n) for kind, n in zip(kinds, batch["length"].to_pylist())], np.int64).reshape(-1, 2)
            columns = [_unfolded(batch[c]) if c == unfold else batch[c] for c in batch.schema.names]
            yield pa.record_batch([*columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])], names=[*batch.schema.names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {'array<int>' if f.name == unfold else f.dataType.simpleString()}" for f in pieces.schema)
    return in_small_batches(dealt).mapInArrow(fill, f"{fields}, sequence_id long, offset long")
