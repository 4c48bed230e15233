"""Look up facts about hashed keys (windows, n-grams) over the whole corpus without one row per key.

Documents are dealt into blocks by a hash of their id. A block's task finds its
distinct keys and asks about all of them at once: the sorted keys are cut into
ranges, and each range travels to the task of that range as one binary value.
There the blocks' questions meet, and each gets an array of answers in the order
of its keys. The block's task reads its documents again (the same shuffle files),
finds the same keys in the same order, and lines the answers up with them.

A key costs about 6 bytes of shuffle, plus its value. However often a key occurs, a
block asks about it once, so frequent keys do not pile up in one task. A block's
content depends only on the document ids, so a task that runs again on another
executor builds the same questions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most text bytes per block, on average. A block's task holds about 15 times as much in memory.
BLOCK_BYTES = 8 << 20
#: Text bytes below which a further block or key range costs more than it helps.
LEAST_BYTES = 1 << 19

QUESTIONS = "range int, block int, part string, keys binary, facts binary"
ANSWERS = "block int, part string, range int, facts binary"


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the shuffle's compression then removes the zeros."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _from_planes(data: bytes, dtype: str, offset: int = 0) -> np.ndarray:
    if len(data) == offset:
        return np.zeros(0, dtype=dtype)
    planes = np.frombuffer(data, dtype=np.uint8, offset=offset).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which are short where there are many keys."""
    return _planes(np.diff(keys, prepend=np.uint64(0)).astype("<u8"))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, "<u8"), dtype=np.uint64)


_HEAD = np.dtype([("size", "<i8"), ("low", "<i8"), ("width", "<i8")])


def pack(values: np.ndarray) -> bytes:
    """Integers as their minimum, one bit each for whether they are above it, and the differences that are not 0."""
    if not len(values):
        return b""
    above = values.astype(np.int64) - int(values.min())
    width = next(w for w in (1, 2, 4, 8) if int(above.max()) < 1 << (8 * w - 1))
    head = np.array([(len(values), int(values.min()), width)], dtype=_HEAD)
    return head.tobytes() + np.packbits(above != 0).tobytes() + _planes(above[above != 0].astype(f"<i{width}"))


def unpack(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, dtype=np.int64)
    size, low, width = np.frombuffer(data, dtype=_HEAD, count=1)[0].item()
    bits = np.frombuffer(data, dtype=np.uint8, offset=_HEAD.itemsize, count=-(-size // 8))
    out = np.zeros(size, dtype=np.int64)
    out[np.unpackbits(bits, count=size) > 0] = _from_planes(data, f"<i{width}", _HEAD.itemsize + len(bits))
    return out + low


def in_blocks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """Documents as (block, doc_id, text), and the number of key ranges to use with them.

    There are enough blocks to keep every shuffle partition busy and to hold at most
    about BLOCK_BYTES each, and as many ranges as shuffle partitions. Both are fewer
    for small inputs, because each block sends each range a row.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    useful = 1 + size // LEAST_BYTES
    blocks = max(min(2 * partitions, useful), -(-size // BLOCK_BYTES))
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(blocks)).cast("int").alias("block"),
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.col(text).alias("text"),
    )
    return rows, min(partitions, useful)


def questions(block: int, part: str, n_ranges: int, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
    """One row per key range for a block's sorted distinct keys and one integer fact about each."""
    edges = np.array([(i << 64) // n_ranges for i in range(1, n_ranges)], dtype=np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    filled = [r for r in range(n_ranges) if cuts[r + 1] > cuts[r]]
    return pa.table(
        {
            "range": pa.array(filled, pa.int32()),
            "block": pa.array([block] * len(filled), pa.int32()),
            "part": pa.array([part] * len(filled), pa.string()),
            "keys": pa.array([pack_keys(keys[cuts[r] : cuts[r + 1]]) for r in filled], pa.binary()),
            "facts": pa.array([pack(facts[cuts[r] : cuts[r + 1]]) for r in filled], pa.binary()),
        }
    )


def answer(asked: DataFrame, combine: np.ufunc, reply: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Combine each key's facts over all blocks, and send every block `reply(combined, own)`."""

    def resolve(table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_keys(x.as_py()) for x in table["keys"]])
        own = np.concatenate([unpack(x.as_py()) for x in table["facts"]])
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
        merged = combine.reduceat(own[order], first)
        combined = np.empty_like(own)
        combined[order] = np.repeat(merged, np.diff(np.append(first, len(own))))
        replies = reply(combined, own)
        ends = np.cumsum([len(x.as_py()) // 8 for x in table["keys"]])
        facts = [pack(x) for x in np.split(replies, ends[:-1])]
        return table.select(["block", "part", "range"]).append_column("facts", pa.array(facts, pa.binary()))

    return asked.groupBy("range").applyInArrow(resolve, ANSWERS)


def replies(answers: pa.Table, part: str) -> np.ndarray:
    """A block's answers to one of its questions, in the order of its sorted keys."""
    rows = sorted((r["range"], r["facts"]) for r in answers.to_pylist() if r["part"] == part)
    return np.concatenate([np.zeros(0, dtype=np.int64), *(unpack(facts) for _, facts in rows)])
