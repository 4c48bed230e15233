"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from graphloom.operators.algorithms import weak_components
from graphloom.sources.tables import materialize, read_table

BITS = 64
#: Fingerprint variants that one task compares at once, on average.
VARIANTS_PER_TASK = 1 << 21
#: Words whose hashes are counted at once.
_RUN = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text: per bit, whether over half of its shingles' XXH64 hashes have it set.

    A-Z are lower-cased and words end at ASCII white space. A text shorter than a
    shingle hashes as a whole; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count, ones = max(1, len(words) - shingle + 1), np.zeros(BITS, dtype=np.int64)
    for first in range(0, count, _RUN):
        part = words[first : first + _RUN + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part])
        starts = np.concatenate(([0], ends[:-1])).tolist()
        ends = (ends[min(shingle, len(part)) - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > count))


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """`docs` with one more column, the fingerprint as a signed 64-bit integer."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found.view(np.int64))], [*batch.schema.names, name]
            )

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, LongType())]))


class Ball:
    """The variants of a fingerprint within half the distance, dealt over 2**groups tasks.

    The bits form `groups` groups. A variant belongs to the task whose number
    holds the parity of each group. Flipping up to `radius` bits changes up to
    `radius` parities, so a fingerprint travels once to each of few tasks, and
    the task itself makes the variants that belong to it.
    """

    def __init__(self, distance: int, groups: int):
        self.radius, self.groups = -(-distance // 2), groups
        self.masks: dict[int, list[int]] = {}
        for flips in range(self.radius + 1):
            for bits in combinations(range(BITS), flips):
                moved = 0
                for bit in bits:
                    moved ^= 1 << (bit % groups)
                self.masks.setdefault(moved, []).append(sum(1 << bit for bit in bits))
        self.moves = np.array(sorted(self.masks), dtype=np.int64)

    def home(self, prints: np.ndarray) -> np.ndarray:
        """Task number of the unchanged fingerprints."""
        out = np.zeros(len(prints), dtype=np.int64)
        for group in range(self.groups):
            mask = sum(1 << bit for bit in range(group, BITS, self.groups))
            out |= (np.bitwise_count(prints & np.uint64(mask)) & 1).astype(np.int64) << group
        return out

    def links(self, task: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each fingerprint with the smallest one it is connected to through this task's variants."""
        moved = self.home(prints) ^ task
        variants, owners = [], []
        for move in np.unique(moved):
            at = np.flatnonzero(moved == move)
            made = prints[at][:, None] ^ np.array(self.masks[int(move)], dtype=np.uint64)[None, :]
            variants.append(made.ravel())
            owners.append(np.repeat(at, made.shape[1]))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variants)
        variants, owners = variants[order], owners[order]
        same = np.flatnonzero(variants[1:] == variants[:-1])
        pairs = np.unique(np.stack((owners[same], owners[same + 1])), axis=1)
        return _components(prints, *pairs)


def _components(prints: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest fingerprint of every linked fingerprint's component."""
    root = np.arange(len(prints))
    while True:
        a, b = root[left], root[right]
        if np.array_equal(a, b):
            break
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints which differ in up to `distance` bits.

    `prints` has distinct values in its column `fingerprint`. Two fingerprints
    within the distance have a common variant within half of it. Conversely, all
    fingerprints that share a variant are within the distance (one bit more if
    it is odd, so an odd distance is refused). A task therefore connects them to
    one representative without listing their pairs. Each fingerprint yields at most one link per
    task, however many others are near it.
    """
    if distance % 2 or distance < 0:
        raise ValueError("the distance must be even")
    variants = prints.count() * sum(comb(BITS, flips) for flips in range(distance // 2 + 1))
    ball = Ball(distance, min(24, max(8, ceil(log2(variants / VARIANTS_PER_TASK + 1)))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            tasks = ball.home(found)[:, None] ^ ball.moves[None, :]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tasks.ravel()), pa.array(np.repeat(found.view(np.int64), len(ball.moves)))],
                ["task", "fingerprint"],
            )

    def link(key: tuple, table: pa.Table) -> pa.Table:
        src, dst = ball.links(key[0].as_py(), table["fingerprint"].to_numpy().view(np.uint64))
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "task bigint, fingerprint bigint")
    return dealt.groupBy("task").applyInArrow(link, "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Give every document its fingerprint and the smallest document id it is connected to.

    Documents are connected if their fingerprints differ in up to `distance` bits,
    directly or through others. Equal fingerprints are merged first, so a group
    of copies counts as one. Returns one row per input row: doc_id, fingerprint
    and component_id. Null and empty texts have fingerprint 0 and are connected like
    any other. A null id is never the smallest unless all of its component are null.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = materialize(with_fingerprints(narrow, shingle).select("doc_id", "fingerprint"))
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    labels = weak_components(
        prints.select(F.col("fingerprint").alias("id")), fingerprint_links(prints, distance)
    ).withColumnRenamed("id", "fingerprint")
    members = prints.join(labels, "fingerprint")
    # Saved first: a join right after an aggregation could not split a component with very many fingerprints.
    smallest = materialize(members.groupBy("component").agg(F.min("first").alias("component_id")))
    by_print = members.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of several rows with that id and fingerprint, one stays.
    """
    found = near_duplicates(docs, shingle, distance)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("component_id").agg(F.min("fingerprint").alias("_fingerprint"))
    rows = with_fingerprints(docs, shingle, name="_fingerprint")
    same = rows["doc_id"].eqNullSafe(kept["component_id"]) & (rows["_fingerprint"] == kept["_fingerprint"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_fingerprint"]).drop("_fingerprint")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
