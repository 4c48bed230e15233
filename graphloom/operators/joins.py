"""Joins whose frequent keys are spread over several tasks, or whose result stays together by row."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.sources.tables import materialize, materialize_by, shuffle_partitions

#: Rows of one key that each side brings to one task, about.
PART_ROWS = 1000
#: Frequent keys up to which their table is broadcast; beyond, it is joined by shuffle.
BROADCAST_KEYS = 1_000_000
#: Column of a ``row_join`` that holds the number of the task.
PART = "_part"
#: Rows that a ``row_join`` makes in one task, about.
JOINED_ROWS = 2_000_000
#: Right rows that a ``row_join`` broadcasts at most.
COMMON_ROWS = 500_000
#: Right rows of one key that a ``row_join`` holds in one list, about.
LIST_ROWS = 50_000


def _parts(side: DataFrame, key: str, name: str) -> DataFrame:
    """Keys with over PART_ROWS rows, and the number of parts their rows are cut into."""
    return side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias(name)).where(F.col(name) > 1)


def spread_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` for sides that may both hold many rows of one key.

    Adaptive execution splits a skewed partition by its input size, so it misses a
    key whose few thousand rows on each side make millions of pairs. Here the rows
    of such a key are cut into parts by a hash of the whole row, and every left part
    meets every right part under a join key of its own. The frequent keys are
    counted first, which reads both sides once more.
    """
    parts = materialize(_parts(left, key, "_left_parts").join(_parts(right, key, "_right_parts"), key, "full"))
    n_keys = parts.count()
    if n_keys == 0:
        return left.join(right, key)
    if n_keys <= BROADCAST_KEYS:
        parts = F.broadcast(parts)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        n_own, n_other = (F.coalesce(F.col(f"{name}s"), F.lit(1)) for name in (own, other))
        return side.join(parts, key, "left").select(
            *side.columns,
            F.pmod(F.xxhash64(*side.columns), n_own).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), n_other - 1)).alias(other),
        )

    pairs = dealt(left, "_left_part", "_right_part").join(
        dealt(right, "_right_part", "_left_part"), [key, "_left_part", "_right_part"]
    )
    return pairs.drop("_left_part", "_right_part")


def row_parts(left: DataFrame, right: DataFrame, key: str, others: int = 0) -> int:
    """Number of tasks for a ``row_join`` whose tasks also take ``others`` rows of another table."""
    n_left, n_right = (side.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("n")) for side in (left, right))
    met = n_left.join(n_right.withColumnRenamed("n", "m"), key).agg(F.sum(F.col("n") * F.col("m"))).first()[0]
    return max(left.sparkSession.sparkContext.defaultParallelism, math.ceil(((met or 0) + others) / JOINED_ROWS))


def part_of(row: str, parts: int) -> Column:
    """The task, of ``parts``, in which a ``row_join`` puts a value of its column ``row``."""
    return F.pmod(F.xxhash64(row), F.lit(parts)).cast("int").alias(PART)


def row_join(left: DataFrame, right: DataFrame, key: str, row: str, parts: int | None = None) -> DataFrame:
    """Inner join on ``key`` that keeps all results of one value of the left column ``row`` in one task.

    Sparse products join far more rows than they read. Grouped by ``PART`` and
    other columns, among them ``row``, these rows are never shuffled or saved. Instead the
    right rows go to every part that has their key on the left. Those of the keys
    with the most left rows are broadcast, as nearly every part needs them.

    ``parts`` is the number of tasks, by default from the number of results. A table dealt out with
    ``part_of`` and ``repartitionById`` joins the results on ``PART`` and ``row`` without a further shuffle.
    """
    n_left = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n_left"))
    n_right = right.groupBy(key).agg(F.count(F.lit(1)).alias("_n_right"))
    keys = materialize(n_left.join(n_right, key).withColumn("_level", F.floor(F.log2("_n_left"))))
    levels = keys.groupBy("_level").agg(
        F.sum(F.col("_n_left").cast("double") * F.col("_n_right")).alias("joined"),
        F.sum("_n_right").alias("rows"),
        F.max("_n_right").alias("longest"),
    )
    levels = levels.orderBy(F.col("_level").desc()).collect()
    if parts is None:
        joined = sum(level.joined for level in levels)
        parts = max(left.sparkSession.sparkContext.defaultParallelism, math.ceil(joined / JOINED_ROWS))
    lowest, rows = math.inf, 0
    for level in levels:
        rows += level.rows
        if rows > COMMON_ROWS:
            break
        lowest = level._level
    common = F.broadcast(keys.where(F.col("_level") >= lowest).select(key))

    part = part_of(row, parts)
    rest = F.struct(*(c for c in left.columns if c != key)).alias("_left")
    left = left.where(F.col(key).isNotNull()).select(part, key, rest)
    right = right.select(key, F.struct(*(c for c in right.columns if c != key)).alias("_right"))
    on = [key]
    if any(level.longest > LIST_ROWS for level in levels):
        # A long list is cut, and each left row meets every piece.
        pieces = F.ceil(F.col("_n_right") / LIST_ROWS)
        long = F.broadcast(keys.where(F.col("_n_right") > LIST_ROWS).select(key, pieces.alias("_pieces")))
        n = F.coalesce("_pieces", F.lit(1).cast("long"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("_piece")
        left = left.join(long, key, "left").select(PART, key, "_left", every)
        right = right.join(long, key, "left").select(key, "_right", F.pmod(F.xxhash64("_right"), n).alias("_piece"))
        on = [key, "_piece"]
    lists = right.groupBy(*on).agg(F.collect_list("_right").alias("_rights"))
    wanted = left.join(common, key, "left_anti").groupBy(*on).agg(F.collect_set(PART).alias("_parts"))
    sent = lists.join(wanted, on).select(F.explode("_parts").alias(PART), *on, "_rights")
    met = (
        left.unionByName(sent, allowMissingColumns=True)
        .repartitionById(parts, F.col(PART))
        .groupBy(PART, *on)
        .agg(F.collect_list("_left").alias("_lefts"), F.first("_rights", ignorenulls=True).alias("_rights"))
    )
    everywhere = F.broadcast(lists.join(common, key, "left_semi").withColumnRenamed("_rights", "_common"))
    return (
        met.join(everywhere, on, "left")
        .select(PART, key, F.explode("_lefts").alias("_left"), F.coalesce("_rights", "_common").alias("_rights"))
        .select(PART, key, "_left", F.explode("_rights").alias("_right"))
        .select(PART, key, "_left.*", "_right.*")
    )


@dataclass(frozen=True)
class SavedEdges:
    """Edges saved for loops that join them with rows per source in every round.

    Most edges are partitioned by source, so a round need not shuffle them. A source
    with more edges than an average partition holds is frequent. There are fewer
    of those than partitions, and their edges are spread over all of them.
    """

    by_source: DataFrame
    spread: DataFrame | None
    frequent: DataFrame

    @classmethod
    def save(cls, edges: DataFrame) -> SavedEdges:
        """Save ``edges``, which have ``src``, ``dst`` and any other columns."""
        edges = materialize(edges)
        partitions = shuffle_partitions(edges.sparkSession)
        average = edges.count() / partitions
        degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        frequent = materialize(degrees.where(F.col("n") > average).select("src"))
        if partitions == 1 or frequent.isEmpty():
            return cls(materialize_by(edges, "src"), None, frequent)
        few = F.broadcast(frequent)
        spread = materialize(edges.join(few, "src", "left_semi").repartition(partitions, "src", "dst"))
        return cls(materialize_by(edges.join(few, "src", "left_anti"), "src"), spread, frequent)

    def join(self, state: DataFrame, unique: bool = True) -> DataFrame:
        """Inner join on ``src`` with ``state``, which is partitioned by it.

        With ``unique``, ``state`` has one row per source at most, so the rows of the
        frequent sources are fewer than the partitions and are broadcast.
        """
        joined = self.by_source.join(state.hint("shuffle_hash"), "src")
        if self.spread is None:
            return joined
        few = state.join(F.broadcast(self.frequent), "src", "left_semi")
        return joined.unionByName(self.spread.join(F.broadcast(few) if unique else few, "src"))
