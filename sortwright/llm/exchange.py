"""Find which hashes of a document other documents hold too, without shipping rows per hash.

Three steps, each dealt by Spark over all executors:

1. Batches of rows hash their texts. Every distinct hash of a batch goes once,
   packed in binary, to the range of hash values it falls in.
2. Each range counts the batches that hold a hash and answers those whose
   hash is shared.
3. The answers meet the batch's own rows again, and the caller finishes them.

A hash that a third of all documents hold costs one entry per batch, so no
range grows with the documents of a hot passage. The number of ranges grows
with the input, so that a range stays small. Where a false match would do harm,
a second hash is sent along and both must agree. Batches are named by their
input partition and place in it, so read the input from a table: a retried
task then makes the same batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortwright.llm.text import mix
from sortwright.session import in_small_batches

#: Text bytes and rows of one batch: its rows travel as one binary value.
BATCH_BYTES, BATCH_ROWS = 4 << 20, 20_000
#: Ranges for each input partition; with 128 MB partitions a range is some 25 MB.
RANGES_PER_PARTITION = 8
#: Bits of a hash that are sent; its range tells the rest.
_SENT = 47

#: From rows to their hashes and, if matches are to be checked, a second 32-bit hash of the same things (else None).
Hashes = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]
#: From rows, their keyed hashes, and the shared keys with the level and whether an earlier batch has them.
Finish = Callable[[pa.Table, "Shared"], pa.Table]


class Shared:
    """A batch's hashes that occur in more than one row, sorted by key."""

    def __init__(self, ranges: int, keys: np.ndarray, level: np.ndarray, earlier: np.ndarray):
        self.ranges, self.keys, self.level, self.earlier = ranges, keys, level, earlier

    def find(self, hashes: np.ndarray, checks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of ``hashes``, where each stands among the shared ones, and whether it does."""
        keys = _joined(keyed(hashes, self.ranges), checks)
        if not len(self.keys):
            return keys, np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return keys, at, self.keys[at] == keys


def keyed(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """What is kept of a hash: its range (the remainder) and the low 47 bits of the quotient."""
    return hashes % np.uint64(ranges << _SENT) if ranges < 1 << (64 - _SENT) else hashes


def _joined(keys: np.ndarray, checks: np.ndarray | None) -> np.ndarray:
    """Key and check in one number, for use inside a batch; equal keys with different checks stay apart."""
    return keys if checks is None else keys ^ mix(checks.astype(np.uint64))


def _grouped(keys: np.ndarray, checks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """An order with equal entries side by side, earlier ones first, and which places there begin a group."""
    order = np.argsort(keys, kind="stable") if checks is None else np.lexsort((checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(keys[order]) != 0
    if checks is not None:
        new[1:] |= np.diff(checks[order]) != 0
    return order, new


def _pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view(np.uint64)


def row_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.Table]:
    """Cut Arrow batches so that each holds few rows and, but for single long texts, few bytes."""
    for batch in batches:
        sizes = np.diff(np.concatenate(([0], np.cumsum(_byte_lengths(batch.column(text))))))
        begin = 0
        while begin < len(sizes):
            total = np.cumsum(sizes[begin : begin + BATCH_ROWS])
            rows = max(1, int(np.searchsorted(total, BATCH_BYTES, "right")))
            yield pa.table(batch.slice(begin, rows).columns, names=batch.schema.names)
            begin += rows


def _byte_lengths(column: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)


def _ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def with_shared_hashes(
    docs: DataFrame,
    text: str,
    hashes_of: Hashes,
    finish: Finish,
    schema: StructType | str,
    carried: list[str] | None = None,
    checked: bool = False,
) -> DataFrame:
    """``docs`` finished batch by batch, knowing which of their hashes are shared.

    ``carried`` names the columns that ``finish`` needs (all by default). With
    ``checked``, ``hashes_of`` also gives second hashes, which must match too.
    """
    ranges = max(1, RANGES_PER_PARTITION * docs.rdd.getNumPartitions())
    carried = carried or docs.columns

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for ordinal, table in enumerate(row_batches(batches, text)):
            hashes, checks = hashes_of(table)
            keys = keyed(hashes, ranges)
            order, new = _grouped(keys, checks)
            first = np.flatnonzero(new)
            many = np.diff(np.append(first, len(order))) > 1
            part = (keys[order[first]] % np.uint64(ranges)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            part, many, order = part[by_part], many[by_part], order[first[by_part]]
            values = keys[order] // np.uint64(ranges) << np.uint64(1) | many.astype(np.uint64)
            full, cuts = np.unique(part, return_index=True)
            spans = [slice(a, b) for a, b in zip(cuts, np.append(cuts[1:], len(part)))]
            asked = [_pack(values[x]) + (checks[order[x]].tobytes() if checked else b"") for x in spans]
            batch = (partition << 32) + ordinal
            home = (partition * RANGES_PER_PARTITION + ordinal) % ranges  # the rows pass through some range
            yield pa.record_batch(
                {
                    "part": pa.array([*full, home], pa.int32()),
                    "batch": pa.array([batch] * (len(full) + 1), pa.int64()),
                    "hashes": pa.array([*asked, None], pa.binary()),
                    "rows": pa.array([None] * len(full) + [_ipc(table.select(carried))], pa.binary()),
                }
            )

    def answer(table: pa.Table) -> pa.Table:
        asks = table.filter(table["hashes"].is_valid()).sort_by("batch")
        kept = table.filter(table["rows"].is_valid()).select(["part", "batch", "hashes", "rows"])
        if not asks.num_rows:
            return kept
        raw = [x.as_py() for x in asks["hashes"]]
        sizes = [len(x) // (10 if checked else 6) for x in raw]
        flat = np.concatenate([_unpack(x[: 6 * n]) for x, n in zip(raw, sizes)])
        check = np.frombuffer(b"".join(x[6 * n :] for x, n in zip(raw, sizes)), np.uint32) if checked else None
        value = flat >> np.uint64(1)
        order, new = _grouped(value, check)
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(order)))
        shared = (times > 1) | np.logical_or.reduceat((flat & np.uint64(1) > 0)[order], first)
        level = np.minimum(np.frexp(times.astype(float))[1], 63).astype(np.uint8)
        # a byte for how widely an entry is shared and whether an earlier batch has it
        note, hit = np.zeros(len(order), np.uint8), np.zeros(len(order), bool)
        note[order] = np.repeat(level, times) | ~new * np.uint8(64)
        hit[order] = np.repeat(shared, times)
        answers, begin = [], 0
        for n in sizes:
            at = begin + np.flatnonzero(hit[begin : begin + n])
            begin += n
            answers.append(_pack(value[at]) + (check[at].tobytes() if checked else b"") + note[at].tobytes() if len(at) else None)
        told = pa.table({"part": asks["part"], "batch": asks["batch"], "hashes": pa.array(answers, pa.binary()), "rows": pa.nulls(len(answers), pa.binary())})
        return pa.concat_tables([told.filter(told["hashes"].is_valid()), kept])

    def gather(table: pa.Table) -> pa.Table:
        keys, notes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        width = 11 if checked else 7
        rows = None
        for part, raw, own in zip(table["part"].to_pylist(), table["hashes"], table["rows"]):
            if own.is_valid:
                rows = pa.ipc.open_stream(own.as_buffer()).read_all()
                continue
            raw = raw.as_py()
            n = len(raw) // width
            check = np.frombuffer(raw[6 * n : 10 * n], np.uint32) if checked else None
            keys.append(_joined(_unpack(raw[: 6 * n]) * np.uint64(ranges) + np.uint64(part), check))
            notes.append(np.frombuffer(raw[(width - 1) * n :], np.uint8))
        key, note = np.concatenate(keys), np.concatenate(notes)
        order = np.argsort(key)
        key, note = key[order], note[order]
        return finish(rows, Shared(ranges, key, note & 63, (note & 64) > 0))

    wire = "part int, batch long, hashes binary, rows binary"
    asked = in_small_batches(docs).mapInArrow(scatter, wire)
    answered = asked.groupBy("part").applyInArrow(answer, wire)
    return answered.groupBy("batch").applyInArrow(gather, schema)


def spread(*columns: str):
    """A hash of columns as a non-negative long."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 62) - 1))
