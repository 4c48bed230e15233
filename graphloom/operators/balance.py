"""Split an undirected graph into parts of nearly equal size with few links between them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.algorithms import symmetric
from graphloom.operators.follows import numbered
from graphloom.operators.joins import SavedEdges
from graphloom.sources.tables import materialize, materialize_by

#: Rounds that gather vertices into communities at the start. More rounds would give larger ones.
GATHERING = 8
#: Share of vertices that may still want to move when the search stops.
STRAY = 0.005
#: Parts exchange vertices in the first rounds, or until this share of vertices is left to move.
EXCHANGES, NEARLY_DONE = 15, 0.02


def size_limits(n: int, parts: int, slack: float = 0.05) -> tuple[int, int]:
    """Least and greatest number of vertices of a part."""
    return math.floor((1 - slack) * n / parts + 1e-9), math.ceil((1 + slack) * n / parts - 1e-9)


def move_quotas(wanted: np.ndarray, sizes: np.ndarray, low: int, high: int) -> np.ndarray:
    """How many vertices may move from each part to each other at once, so that all sizes stay in the limits.

    `wanted[a, b]` vertices would like to move from a to b. Parts may exchange vertices even
    when full. The largest movements are cut first.
    """
    quota = wanted.copy()
    while True:
        after = sizes - quota.sum(axis=1) + quota.sum(axis=0)
        if (after <= high).all() and (after >= low).all():
            return quota
        for part in range(len(sizes)):
            for flows, excess in ((quota[:, part], after[part] - high), (quota[part], low - after[part])):
                while excess > 0 and flows.any():
                    largest = flows.argmax()
                    cut = min(excess, max(1, flows[largest] // 2))
                    flows[largest] -= cut
                    excess -= cut


def _with_neighbours(graph: SavedEdges, state: DataFrame, parts: int) -> DataFrame:
    """`state` with `held`, the number of a vertex's neighbours in each part."""
    counts = graph.join(state.select(F.col("id").alias("src"), "part")).groupBy(F.col("dst").alias("id")).agg(
        F.array(*(F.count(F.when(F.col("part") == part, 1)).cast("int") for part in range(parts))).alias("held")
    )
    none = F.array_repeat(F.lit(0), parts)
    return state.join(counts, "id", "left").select("id", "part", F.coalesce("held", none).alias("held"))


def _wishes(state: DataFrame, turn: int, low: int, high: int, sizes: np.ndarray) -> DataFrame:
    """Per vertex: the other part that holds most of its neighbours, and the best one with room, if better than its own.

    Columns id, part, any and free; each of the last two is the wanted part or null.
    """
    parts, open_ = range(len(sizes)), (sizes < high).tolist()
    own = F.get("held", F.col("part"))

    def best(usable: list[bool]):
        # Equal counts are decided by the vertex, so that no part attracts all of them.
        choices = [
            F.when(
                (F.col("part") != part) & (F.get("held", F.lit(part)) > own),
                F.struct(F.get("held", F.lit(part)), F.hash("id", F.lit(part), F.lit(turn)), F.lit(part).alias("to")),
            )
            for part in parts
            if usable[part]
        ]
        return F.array_max(F.array(*choices))["to"] if choices else F.lit(None).cast("int")

    may_leave = F.get(F.lit((sizes > low).tolist()), F.col("part"))
    return state.select(
        "id", "part", best([True] * len(open_)).alias("any"), F.when(may_leave, best(open_)).alias("free")
    )


def _communities(ids: DataFrame, graph: SavedEdges) -> DataFrame:
    """Loose communities: ``id, label``. Nodes take the label heaviest among their neighbours, some in each round.

    A neighbour weighs less the more links it has, so that hubs don't draw everything together.
    """
    state = materialize_by(ids.select("id", F.col("id").alias("label")), "id")
    for turn in range(GATHERING):
        weights = (
            graph.join(state.withColumnRenamed("id", "src"))
            .groupBy(F.col("dst").alias("id"), "label")
            .agg(F.sum("w").alias("w"))
        )
        heaviest = weights.groupBy("id").agg(F.max(F.struct("w", F.hash("label"), "label")).alias("best"))
        stays = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(10)) >= 7
        label = F.when(stays, F.col("label")).otherwise(F.coalesce("best.label", "label"))
        state = materialize_by(state.join(heaviest, "id", "left").select("id", label.alias("label")), "id")
    return state


def balanced_parts(nodes: DataFrame, edges: DataFrame, parts: int = 10) -> DataFrame:
    """Give every node a part from 0 to `parts` - 1: columns id, part.

    Part sizes stay within 5% of the average. `nodes` has id, `edges` src and dst; direction,
    repeats and self-loops don't matter. At the end at most 0.5% of the nodes could move alone
    to a part with room that holds more of their neighbours.

    The parts start as even runs of nodes ordered by community. In every round some of those with more neighbours elsewhere
    move there, as far as the size limits allow for all movements together. Every other of the
    first rounds also lets full parts exchange nodes. When neighbours that move at once undo each
    other's gain, fewer nodes move per round; in the end each move removes links between parts.

    Only numbers of wanted moves between parts reach the driver.
    """
    links = materialize(symmetric(edges))
    weight = (F.lit(1.0) / F.col("n")).alias("w")
    degrees = links.groupBy("u").agg(F.count(F.lit(1)).alias("n")).select("u", weight)
    graph = SavedEdges.save(links.join(degrees, "u").select(F.col("u").alias("src"), F.col("v").alias("dst"), "w"))
    ids = nodes.select("id").where(F.col("id").isNotNull()).distinct()
    place = numbered(_communities(ids, graph), [F.xxhash64("label"), F.col("label"), F.col("id")])
    n = place.count()
    low, high = size_limits(n, parts)
    state = materialize_by(place.select("id", F.floor((F.col("pos") - 1) * parts / max(n, 1)).cast("int").alias("part")), "id")
    sizes = np.zeros(parts, dtype=np.int64)
    for part, size in state.groupBy("part").count().collect():
        sizes[part] = size
    state = materialize_by(_with_neighbours(graph, state, parts), "id")
    turn, moving, least = 0, 0.5, n
    while True:
        wishes = materialize(_wishes(state, turn, low, high, sizes).where("any is not null"))
        stray = wishes.where("free is not null").count()
        if stray <= STRAY * n:
            return state.select("id", "part")
        turn += 1
        settling = turn > EXCHANGES or stray < NEARLY_DONE * n
        if settling and stray >= least:
            moving = max(0.7 * moving, 1 / n)
        least = min(least, stray)
        luck = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        movers = wishes.select("id", "part", F.col("free" if settling or turn % 2 else "any").alias("to"), luck.alias("luck"))
        ranked = numbered(movers.where((F.col("luck") < moving) & F.col("to").isNotNull()), ["part", "to", "luck", "id"])
        wanted = np.zeros((parts, parts), dtype=np.int64)
        for part, to, count in ranked.groupBy("part", "to").count().collect():
            wanted[part, to] = count
        quota = move_quotas(wanted, sizes, low, high)
        state = materialize_by(_moved(graph, state, ranked, wanted, quota), "id")
        sizes += quota.sum(axis=0) - quota.sum(axis=1)


def _moved(graph: SavedEdges, state: DataFrame, ranked: DataFrame, wanted: np.ndarray, quota: np.ndarray) -> DataFrame:
    """`state` after the first `quota` of the `wanted` moves between each two parts.

    Only vertices that move tell their neighbours, so a round sends less the fewer move.
    """
    last = (np.cumsum(wanted) - wanted.ravel()).reshape(wanted.shape) + quota
    allowed = F.get(F.get(F.lit(last.tolist()), F.col("part")), F.col("to"))
    granted = materialize_by(ranked.where(F.col("pos") <= allowed).select("id", "part", "to"), "id")
    told = graph.join(granted.withColumnRenamed("id", "src")).groupBy(F.col("dst").alias("id"))
    change = (F.when(F.col("to") == part, 1).when(F.col("part") == part, -1).otherwise(0) for part in range(len(quota)))
    changes = told.agg(F.array(*(F.sum(c).cast("int") for c in change)).alias("change"))
    held = F.when(F.col("change").isNull(), F.col("held")).otherwise(F.zip_with("held", "change", lambda a, b: a + b))
    return state.join(granted.select("id", "to"), "id", "left").join(changes, "id", "left").select(
        "id", F.coalesce("to", "part").alias("part"), held.alias("held")
    )
