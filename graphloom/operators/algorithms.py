"""Iterative graph algorithms over edge DataFrames with 64-bit node ids.

Every algorithm is a loop of joins and grouped aggregates; each round's state is
checkpointed to the shared checkpoint folder, and the Python loop only reads
back scalars (a change count, a norm) to decide when to stop. No node or edge
list ever passes through the driver.

Hot nodes: per-node minima, counts and arg-max choices are grouped aggregates
with a map-side partial step, so a node with millions of links is combined
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.joins import SavedEdges
from graphloom.sources.tables import materialize, materialize_by


def encode_nodes(nodes: DataFrame, name: str = "node") -> DataFrame:
    """Give every distinct value of column ``name`` a 64-bit ``id`` in value order.

    The ids come from a global sort, so comparing ids compares the values (for
    strings: by Unicode code point). The table is checkpointed because the ids
    would change if the sort were recomputed with another partitioning.
    """
    ordered = nodes.select(name).distinct().orderBy(name)
    return materialize(ordered.select(name, F.monotonically_increasing_id().alias("id")))


def symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops dropped: ``u, v`` distinct."""
    pairs = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


# ------------------------------------------------------------------ weak components


def _large_star(edges: DataFrame) -> DataFrame:
    sym = symmetric(edges)
    low = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    sym = symmetric(edges).where(F.col("v") < F.col("u"))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    moved = sym.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    kept = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(kept).distinct()


def weak_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest id of its weakly connected component.

    ``nodes`` has ``id``; ``edges`` has ``src, dst`` (direction ignored). Uses
    the alternating large-star / small-star contraction, which converges in
    O(log^2 n) rounds and ends with every component a star around its minimum.
    """
    current = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    while True:
        nxt = materialize(_small_star(_large_star(current)))
        flagged = nxt.withColumn("_new", F.lit(True)).join(
            current.withColumn("_old", F.lit(True)), ["src", "dst"], "full"
        )
        changed = flagged.where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count() > 0
        current = nxt
        if not changed:
            break
    label = symmetric(current).groupBy("u").agg(F.min("v").alias("m"))
    label = label.select(F.col("u").alias("id"), F.least("u", "m").alias("component"))
    return nodes.select("id").distinct().join(label, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


# ---------------------------------------------------------------- strong components


def _min_reaching(color: DataFrame, arcs: DataFrame) -> DataFrame:
    """For every node, the smallest ``color`` among the nodes that reach it (itself included)."""
    color = materialize(color)
    frontier = color
    while True:
        offers = (
            frontier.join(arcs, frontier["id"] == arcs["src"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("color").alias("offer"))
        )
        better = offers.join(color, "id").where(F.col("offer") < F.col("color")).select(
            "id", F.col("offer").alias("color")
        )
        better = materialize(better)
        if better.isEmpty():
            return color
        color = materialize(
            color.join(better.withColumnRenamed("color", "new"), "id", "left").select(
                "id", F.coalesce("new", "color").alias("color")
            )
        )
        frontier = better


def _trim(nodes: DataFrame, arcs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Peel nodes with no arc in or no arc out until none is left: each is a strong component alone."""
    kept, n_kept = nodes, nodes.count()
    ends = F.explode(F.array(*(F.struct(F.col(c).alias("id"), F.lit(c).alias("end")) for c in ("src", "dst"))))
    while True:
        both = arcs.select(ends.alias("e")).groupBy("e.id").agg(F.min("e.end").alias("a"), F.max("e.end").alias("b"))
        inner = materialize(both.where(F.col("a") != F.col("b")).select("id"))
        n_inner = inner.count()
        if n_inner == n_kept:
            return kept, arcs, nodes.join(kept, "id", "left_anti").select("id", F.col("id").alias("component"))
        kept, n_kept = inner, n_inner
        arcs = materialize(
            arcs.join(kept.select(F.col("id").alias("src")), "src", "left_semi").join(
                kept.select(F.col("id").alias("dst")), "dst", "left_semi"
            )
        )


def strong_components(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Label every node with the smallest id of its strongly connected component.

    Trimming removes nodes on no path between cycles. Then each node is coloured with the
    smallest id reaching it; a node whose colour is its own id is a root, and
    the nodes of that colour from which the root is reached form its component.
    Components found are removed, and so are arcs between colours, which lie on no
    cycle. The rest is coloured again, by the largest and the smallest id in turn, so
    that a chain of components in id order doesn't take a turn for each.
    """
    remaining = materialize(nodes.select("id").distinct())
    live = materialize(arcs.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    parts = []
    own = F.col("id")
    while True:
        remaining, live, singles = _trim(remaining, live)
        parts.append(materialize(singles))
        if remaining.isEmpty():
            break
        color = _min_reaching(remaining.select("id", own.alias("color")), live)
        # Backward search from each root, staying inside the root's colour.
        same = (
            live.join(color.select(F.col("id").alias("src"), F.col("color").alias("c1")), "src")
            .join(color.select(F.col("id").alias("dst"), F.col("color").alias("c2")), "dst")
            .where(F.col("c1") == F.col("c2"))
            .select("src", "dst", F.col("c1").alias("color"))
        )
        same = materialize(same)
        found = materialize(color.where(own == F.col("color")))
        frontier = found
        while True:
            step = (
                same.join(frontier.select(F.col("id").alias("dst")), "dst", "left_semi")
                .select(F.col("src").alias("id"), "color")
                .distinct()
                .join(found, "id", "left_anti")
            )
            step = materialize(step)
            if step.isEmpty():
                break
            found = materialize(found.unionByName(step))
            frontier = step
        smallest = found.groupBy("color").agg(F.min("id").alias("component"))
        parts.append(materialize(found.join(smallest, "color").select("id", "component")))
        remaining = materialize(remaining.join(found, "id", "left_anti"))
        live = materialize(
            same.select("src", "dst").join(found.select(F.col("id").alias("src")), "src", "left_anti").join(
                found.select(F.col("id").alias("dst")), "dst", "left_anti"
            )
        )
        if remaining.isEmpty():
            break
        own = F.bitwise_not("id") if len(parts) % 4 == 2 else F.col("id")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------------- PageRank


def pagerank(nodes: DataFrame, arcs: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    Returns ``id, rank`` summing to 1. Iterates until the largest relative
    change of any rank falls below ``tol``; the remaining error is then at most
    about ``tol * damping / (1 - damping)`` relative. Each round is one join of ranks into
    the weighted arcs, one grouped sum per target, and one aggregate that gives
    both the convergence test and the next round's dangling mass.
    """
    ids = materialize(nodes.select("id").distinct())
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(0.0))
    links = arcs.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    out_deg = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    # Arcs are saved partitioned by source and ranks by id, so joining ranks into
    # the arcs needs no shuffle; each round shuffles only the partial sums.
    weighted = SavedEdges.save(
        links.join(out_deg.withColumnRenamed("id", "src"), "src").select(
            "src", "dst", (F.lit(1.0) / F.col("out")).alias("w")
        )
    )
    table = materialize_by(
        ids.join(out_deg, "id", "left").select(
            "id", F.col("out").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank")
        ),
        "id",
    )
    dangling_mass = table.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = (
            weighted.join(table.select(F.col("id").alias("src"), "rank"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = materialize_by(
            table.join(contrib.hint("shuffle_hash"), "id", "left").select(
                "id",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("previous"),
            ),
            "id",
        )
        stats = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling"),
        ).first()
        table = nxt.drop("previous")
        dangling_mass = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tol:
            break
    total = table.agg(F.sum("rank")).first()[0]
    return table.select("id", (F.col("rank") / F.lit(total)).alias("rank"))


# ------------------------------------------------------------------------- k-core


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Core number of every node of the undirected graph, by h-index iteration.

    Each node starts at its degree and repeatedly takes the h-index of its
    neighbours' values (capped by its own), which decreases to the core number.
    """
    sym = materialize(symmetric(edges))
    degree = sym.groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("core"))
    core = materialize_by(
        nodes.select("id").distinct().join(degree, "id", "left").select(
            "id", F.coalesce("core", F.lit(0)).cast("long").alias("core")
        ),
        "id",
    )
    # Links and values are saved partitioned by node, so a round neither shuffles nor broadcasts them.
    links = SavedEdges.save(sym.select(F.col("u").alias("src"), F.col("v").alias("dst")))
    while True:
        vals = (
            links.join(core.select(F.col("id").alias("src"), F.col("core").alias("val")))
            .groupBy(F.col("dst").alias("u"), "val")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        w = Window.partitionBy("u").orderBy(F.col("val").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = (
            vals.withColumn("at_least", F.sum("c").over(w))
            .groupBy(F.col("u").alias("id"))
            .agg(F.max(F.least("val", "at_least")).alias("h"))
        )
        nxt = materialize_by(
            core.join(h.hint("shuffle_hash"), "id", "left").select(
                "id", F.coalesce(F.least("h", "core"), F.lit(0)).cast("long").alias("core"), F.col("core").alias("old")
            ),
            "id",
        )
        changed = nxt.where(F.col("core") != F.col("old")).limit(1).count() > 0
        core = nxt.drop("old")
        if not changed:
            return core


# -------------------------------------------------------------- label propagation


def label_propagation(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Communities by synchronous label propagation on the undirected graph.

    Every node starts with its own id as label and, in each round, takes the
    label most frequent among its neighbours (ties to the smallest label).
    Nodes without neighbours keep their own label. The labels end up constant or
    alternating between two states; a node gets the smaller of its last two.
    """
    sym = materialize(symmetric(edges))
    start = nodes.select("id").distinct()
    labels = materialize(start.select("id", F.col("id").alias("label"), F.lit(None).cast("long").alias("last")))
    while True:
        counts = (
            sym.join(labels.select(F.col("id").alias("v"), "label"), "v")
            .groupBy("u", "label")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        best = counts.groupBy(F.col("u").alias("id")).agg(
            F.max(F.struct("c", (-F.col("label")).alias("neg"))).alias("b")
        )
        labels = materialize(
            labels.join(best, "id", "left").select(
                "id",
                F.coalesce(-F.col("b.neg"), "label").alias("label"),
                F.col("label").alias("last"),
                F.col("last").alias("before"),
            )
        )
        if labels.where(~F.col("label").eqNullSafe(F.col("before"))).isEmpty():
            return labels.select("id", F.least("label", "last").alias("label"))


# ---------------------------------------------------------------------- triangles


def _oriented(edges: DataFrame) -> DataFrame:
    """Every undirected edge once, from its lower (degree, id) end ``a`` to the higher one ``b``.

    This bounds every node's out-degree by about sqrt(2m).
    """
    sym = materialize(symmetric(edges))
    degree = sym.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    ranked = sym.join(degree, "u").join(degree.select(F.col("u").alias("v"), F.col("d").alias("dv")), "v")
    return materialize(
        ranked.where(F.struct("d", "u") < F.struct("dv", "v")).select(F.col("u").alias("a"), F.col("v").alias("b"))
    )


def triangle_count(edges: DataFrame) -> int:
    """Number of triangles of the undirected simple graph on ``edges``.

    Each triangle is found exactly once, as a two-edge path of oriented edges
    closed by a third one.
    """
    oriented = _oriented(edges)
    first = oriented
    second = oriented.select(F.col("a").alias("b"), F.col("b").alias("c"))
    close = oriented.select(F.col("a").alias("a"), F.col("b").alias("c"))
    return first.join(second, "b").join(close, ["a", "c"], "left_semi").count()


def triangle_estimate(edges: DataFrame, sample: int = 1_000_000, closed: int = 10_000) -> int:
    """Estimated number of triangles, from a sample of wedges.

    A wedge is a pair of edges that leave the same node of the oriented graph; every triangle
    closes exactly one. Every ``step``-th wedge is drawn, about ``sample`` at first. If fewer than
    ``closed`` of them are closed, more are drawn. So the relative standard error is
    about ``1 / sqrt(closed)``, and a graph with few triangles or wedges is counted in full.
    """
    oriented = _oriented(edges)
    # A node's wedges are numbered through: those of its edge at place p start at p (p - 1) / 2.
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("b"), "b")) - 1
    numbered = materialize(oriented.select("a", "b", place.cast("long").alias("place")))
    other = numbered.withColumnRenamed("b", "c")
    sides = oriented.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    wedges = numbered.agg(F.sum(F.col("place").cast("double"))).first()[0] or 0
    step = max(1, int(wedges // sample))
    while True:
        before = F.expr("place * (place - 1) div 2") + F.pmod(F.xxhash64("a"), F.lit(step))
        first = F.pmod(-before, F.lit(step))
        places = F.when(first < F.col("place"), F.sequence(first, F.col("place") - 1, F.lit(step).cast("long")))
        drawn = numbered.select("a", "b", F.explode(places).alias("place")).join(other, ["a", "place"])
        ends = drawn.select(F.least("b", "c").alias("low"), F.greatest("b", "c").alias("high"))
        found = ends.join(sides, ["low", "high"], "left_semi").count()
        if found >= closed or step == 1:
            return found * step
        step = max(1, min(step // 2, max(step // 100, step * found // (2 * closed))))
