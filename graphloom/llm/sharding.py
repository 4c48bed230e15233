"""Spread records over shards of equal bytes through a fixed number of virtual slots."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.sources.tables import read_table, scratch_path

#: Virtual slots. The slot map has this many rows however many records there are.
SLOTS = 4096
#: Bytes that a record takes besides its text.
OVERHEAD = 16

_MAP = "slot int, shard int, bytes bigint, rows bigint"


def record_size(text: str = "text"):
    """UTF-8 bytes of a text (none if null) plus the record's overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + OVERHEAD


def record_slot(doc_id: str = "doc_id", text: str = "text"):
    """The virtual slot of a record; it never changes."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(SLOTS)).cast("int")


def rebalance(slots: dict[int, int], shards: int, old: dict[int, int] | None = None) -> dict[int, int]:
    """Assign slots (slot -> bytes) to shards of nearly equal bytes, moving as few as needed.

    Slots keep the shard they have in `old` as long as it is at most at the average.
    The others go, largest first, to the shard with the fewest bytes, or of equal
    ones to that with the fewest slots. Then single slots move from fuller shards to
    the emptiest while that brings two closer.
    """
    average = sum(slots.values()) / shards
    load, members, loose = [0] * shards, defaultdict(set), []
    for slot in sorted(slots, key=lambda s: (-slots[s], s)):
        shard = (old or {}).get(slot, shards)
        if shard < shards and load[shard] + slots[slot] <= average:
            load[shard] += slots[slot]
            members[shard].add(slot)
        else:
            loose.append(slot)
    heap = [(size, len(members[shard]), shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in loose:
        size, held, shard = heapq.heappop(heap)
        load[shard] = size + slots[slot]
        members[shard].add(slot)
        heapq.heappush(heap, (load[shard], held + 1, shard))
    while (move := _next_move(slots, load, members)) is not None:
        slot, full, empty = move
        members[full].remove(slot)
        members[empty].add(slot)
        load[full] -= slots[slot]
        load[empty] += slots[slot]
    return {slot: shard for shard, held in members.items() for slot in held}


def _next_move(slots: dict[int, int], load: list[int], members: dict[int, set[int]]) -> tuple[int, int, int] | None:
    """The slot to move to the emptiest shard, from the fullest one that can bring them closer by it."""
    empty = load.index(min(load))
    for full in sorted(range(len(load)), key=lambda shard: -load[shard]):
        gap = load[full] - load[empty]
        fitting = [slot for slot in members[full] if 0 < slots[slot] < gap]
        if fitting:
            return min(fitting, key=lambda slot: (abs(gap - 2 * slots[slot]), slot)), full, empty
    return None


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One saved version of a slot map: slot, shard, bytes, rows."""
    return spark.read.schema(_MAP).parquet(f"{folder.rstrip('/')}/version={version}")


def save_map(docs: DataFrame, shards: int, folder: str, version: int = 1) -> DataFrame:
    """Measure the slots of `docs`, edit the previous version of the map, and save it as `version`.

    Version 1 starts afresh; a later one needs its predecessor in `folder`. An
    existing version is never overwritten. The map holds every slot, also those that
    are still empty, so that it places later records too. At most SLOTS rows reach
    the driver.
    """
    spark = docs.sparkSession
    measured = docs.groupBy(record_slot().alias("slot")).agg(
        F.sum(record_size()).alias("bytes"), F.count("*").alias("rows")
    )
    sizes = {slot: (0, 0) for slot in range(SLOTS)} | {slot: (size, rows) for slot, size, rows in measured.collect()}
    old = {} if version == 1 else {r["slot"]: r["shard"] for r in load_map(spark, folder, version - 1).collect()}
    shard_of = rebalance({slot: size for slot, (size, _) in sizes.items()}, shards, old)
    edited = [(slot, shard_of[slot], *sizes[slot]) for slot in sizes]
    spark.createDataFrame(edited, _MAP).coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version}")
    return load_map(spark, folder, version)


def with_shards(docs: DataFrame, slot_map: DataFrame, name: str = "shard") -> DataFrame:
    """`docs` with each record's shard from a saved map. The map is small enough to broadcast by its design."""
    chosen = slot_map.select(F.col("slot").alias("_slot"), F.col("shard").alias(name))
    return docs.withColumn("_slot", record_slot()).join(F.broadcast(chosen), "_slot").drop("_slot")


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Place of every stored document: its shard of nearly equal bytes, and its row number there.

    Row numbers come from a count within each virtual slot, and the rows of the
    shard's earlier slots; no task holds a whole shard.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    saved = save_map(docs, shards, scratch_path(spark, "slots"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot")) - F.col("rows")
    places = saved.select(F.col("slot").alias("_slot"), "shard", before.alias("_before"))
    rows = docs.select(
        "doc_id",
        record_size().alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"),
        record_slot().alias("_slot"),
    )
    order = Window.partitionBy("_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("_row", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(places), "_slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("_before") + F.col("_row")).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
