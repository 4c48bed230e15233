"""Pack documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.encoding import ByteBPE, text_slices
from graphloom.sources.tables import materialize, read_table

CAPACITY = 2048

_PIECES = "doc_id bigint, piece int, start bigint, ids binary"


def token_pieces(
    docs: DataFrame, tokenizer: str | Path, capacity: int = CAPACITY, end: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The token ids of every document, followed by the id `end`, in pieces of at most `capacity`.

    Returns doc_id, piece (from 0), start (ids of the document before the piece) and ids
    (little-endian 32-bit numbers). Only longer documents are cut; all their pieces but the
    first are full. A null text counts as empty and gives one piece with `end` alone. Other
    columns of `docs` are not read. `tokenizer` is a file of the `tokenizers` library; it is
    read here and sent to the tasks.
    """
    model = Path(tokenizer).read_bytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteBPE(model).ids
        for batch in batches:
            doc_ids = batch.column(0)
            for row, texts in text_slices(batch.column(1)):
                encoded = [np.array([*encode(text), end], dtype="<u4").tobytes() for text in texts]
                lengths = np.array([len(ids) // 4 for ids in encoded])
                counts = -(-lengths // capacity)
                owner = np.repeat(np.arange(len(texts)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                stop = lengths[owner] - (counts[owner] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                ids = [encoded[o][4 * a : 4 * b] for o, a, b in zip(owner, start, stop, strict=True)]
                columns = [doc_ids.take(pa.array(row + owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(ids)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "ids"])

    return docs.select(docs[doc_id].cast("long"), docs[text]).mapInArrow(cut, _PIECES)


class Plan:
    """Which sequences take the items of each length, and where, for items known only by length and number.

    The plan's size depends on the capacity, not on the number of items. Each row says:
    from item number `nth` of its length on, put `per` items side by side at `offset` into
    each sequence from `sequence` on. A row holds until the next row of its length.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.n_sequences = capacity, 0
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self._taken: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self.n_reduced = self.n_sequences
        self._best_fit()
        self.rows.sort()

    def _put(self, length: int, per: int, sequence: int, n: int, offset: int) -> None:
        """Fill `n` sequences from `sequence` on with `per` items of one length each."""
        self.rows.append((length, self._taken[length], per, sequence, offset))
        self._taken[length] += n * per
        self.left[length] -= n * per

    def _reduce(self) -> None:
        """Fix sets of at most three items that dominate every other set with the same longest-standing item.

        A set dominates another if the other's items can be grouped so that each group fits into
        the place of one of its items; some best packing then contains it. Removing items
        leaves fewer alternatives, so a set is fixed as often as its items last.
        """
        for item in range(self.capacity, 0, -1):
            while self.left[item] and (chosen := self._dominating(item)):
                times = min(self.left[length] // chosen.count(length) for length in set(chosen))
                offset = 0
                for length in sorted(set(chosen), reverse=True):
                    self._put(length, chosen.count(length), self.n_sequences, times, offset)
                    offset += length * chosen.count(length)
                self.n_sequences += times

    def _dominating(self, item: int) -> list[int] | None:
        room = self.capacity - item
        others = self.left[: room + 1].copy()
        if item <= room:
            others[item] -= 1
        lengths = np.flatnonzero(others)
        if not len(lengths):
            return [item]
        largest = int(lengths[-1])
        # The few smallest items say how many more could fit at all.
        smallest = np.repeat(lengths[:3], np.minimum(others[lengths[:3]], 3))[:3]
        if largest == room or len(smallest) == 1 or smallest[:2].sum() > room:
            return [item, largest]
        if len(smallest) == 3 and smallest.sum() <= room:
            return None
        # At most two more fit.
        if self._largest_pair(others, lengths, room) <= largest:
            return [item, largest]
        others[largest] -= 1
        rest = np.flatnonzero(others[: room - largest + 1])
        if not len(rest):
            return None
        second = int(rest[-1])
        longer = second + 1 + np.flatnonzero(others[second + 1 :])
        between = np.repeat(longer[:2], np.minimum(others[longer[:2]], 2))[:2]
        return [item, largest, second] if len(between) < 2 or between.sum() > room else None

    @staticmethod
    def _largest_pair(others: np.ndarray, lengths: np.ndarray, room: int) -> int:
        """Largest sum of two items that fit into `room` together, 0 if none do."""
        best = 0
        for length in lengths.tolist():
            at = int(np.searchsorted(lengths, room - length, side="right")) - 1
            if at >= 0 and lengths[at] == length and others[length] < 2:
                at -= 1
            if at >= 0:
                best = max(best, length + int(lengths[at]))
        return best

    def _best_fit(self) -> None:
        """Put the remaining items, longest first, each into the fullest sequence with room for it."""
        #: room left -> groups of sequences that have it: first number and how many
        open_: dict[int, list[tuple[int, int]]] = {}
        for length in range(self.capacity, 0, -1):
            for room in sorted(r for r in open_ if r >= length):
                # An item leaves its sequence the fullest one, so the next goes there too while it fits.
                while self.left[length] and open_.get(room):
                    self._fill(open_, length, room, *open_[room].pop())
                if not open_[room]:
                    del open_[room]
                if not self.left[length]:
                    break
            if self.left[length]:
                new = -(-int(self.left[length]) // (self.capacity // length))
                self._fill(open_, length, self.capacity, self.n_sequences, new)
                self.n_sequences += new

    def _fill(self, open_: dict, length: int, room: int, first: int, n: int) -> None:
        """Fill sequences of equal room one after another, and file them by the room that is left."""
        per, offset = room // length, self.capacity - room
        full, rest = divmod(int(self.left[length]), per)
        full = min(full, n)
        if full:
            self._put(length, per, first, full, offset)
            open_.setdefault(room - per * length, []).append((first, full))
        if full < n and rest:
            self._put(length, rest, first + full, 1, offset)
            open_.setdefault(room - rest * length, []).append((first + full, 1))
            full += 1
        if full < n:
            open_.setdefault(room, []).append((first + full, n - full))

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of items given by length and number (from 0) among those of that length."""
        length, nth, per, sequence, offset = np.array(self.rows, dtype=np.int64).reshape(-1, 5).T
        row = np.searchsorted(length * (1 << 50) + nth, lengths * (1 << 50) + numbers, side="right") - 1
        past = numbers - nth[row]
        return sequence[row] + past // per[row], offset[row] + past % per[row] * lengths


def pack(items: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Place every row, `length` long, in a sequence of `capacity`: adds sequence_id and offset.

    Uses few sequences: sets of items that some best packing contains are fixed first, the rest
    is packed best-fit, longest first. Offsets are gapless from 0 and sequence numbers from 0.
    Lengths are whole numbers from 1 to `capacity`; the columns _row, _task and _number are taken.

    Only the number of items of each length reaches the driver, `capacity` numbers at
    most. Rows of one length are numbered within their task, and counts per task and length are added up.
    """
    saved = materialize(items.withColumn("_row", F.monotonically_increasing_id()))
    saved = saved.withColumn("_task", F.shiftright("_row", 33))
    counts = materialize(saved.groupBy(length, "_task").agg(F.count(F.lit(1)).alias("_n")))
    totals = dict(counts.groupBy(length).agg(F.sum("_n")).collect())
    if any(not 1 <= found <= capacity for found in totals):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = Plan(totals, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(lengths.to_numpy(np.int64), numbers.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = F.sum("_n").over(Window.partitionBy(length).orderBy("_task")) - F.col("_n")
    number = F.row_number().over(Window.partitionBy(length, "_task").orderBy("_row")) - 1
    numbered = saved.withColumn("_number", number).join(
        counts.select(length, "_task", before.alias("_before")), [length, "_task"]
    )
    placed = numbered.withColumn("_place", place(F.col(length), F.col("_before") + F.col("_number")))
    return placed.select(*items.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every stored document goes. `tokenizer` defaults to byte_bpe_50k.json in $TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, base_dir, "documents"), path).select(
        "doc_id",
        "piece",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return pack(pieces)
