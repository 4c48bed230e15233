"""Seed selection and nearest-seed partitioning of a directed graph.

Partitioning is a synchronous multi-source breadth-first search. Only the
frontier (the vertices first reached in the previous round) is joined with the
edges in each round, the smallest seed wins among offers of equal depth, and a
vertex keeps the first depth at which it is reached. Every round is checkpointed
to the shared checkpoint folder, so the plan stays small and a lost executor
costs at most one round. The search stops early when the frontier is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.adjacency import arcs, listed_vertices, merged_lines
from graphloom.operators.follows import ranked_top
from graphloom.operators.joins import SavedEdges
from graphloom.sources.tables import materialize, materialize_by


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compact(parts: list[DataFrame], limit: int = 8) -> list[DataFrame]:
    """Keep the list of per-round tables short: fold it into one saved table."""
    if len(parts) <= limit:
        return parts
    return [materialize_by(_union_all(parts), "id")]


def first_positions(adj: DataFrame) -> DataFrame:
    """Place of each vertex's first line: ``vertex_id, src_file, line_no``."""
    first = adj.groupBy("vertex_id").agg(F.min(F.struct("src_file", "line_no")).alias("pos"))
    return first.select("vertex_id", "pos.src_file", "pos.line_no")


def first_seeds(adj: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` distinct vertices in line order: ``rank, vertex_id``."""
    order = [F.col("src_file"), F.col("line_no"), F.col("vertex_id")]
    return ranked_top(first_positions(adj), k, order).select(F.col("rank").cast("int"), "vertex_id")


def seeds_per_file(adj: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` distinct vertices of every file: ``src_file, rank, vertex_id``.

    The per-file limit is applied inside each task before the shuffle, so a
    large file sends only ``k`` rows per task to the final ranking.
    """
    firsts = adj.groupBy("src_file", "vertex_id").agg(F.min("line_no").alias("line_no"))
    w = Window.partitionBy("src_file").orderBy("line_no", "vertex_id")
    return (
        firsts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("src_file", F.col("rank").cast("int"), "vertex_id")
    )


def random_seeds(adj: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """``k`` distinct vertices drawn uniformly, repeatably for a given ``seed``.

    Each distinct vertex gets a hash of (seed, id); the ``k`` smallest win. The
    draw depends only on the set of ids, not on row order or partitioning.
    """
    ids = listed_vertices(adj)
    ranked = ids.orderBy(F.xxhash64(F.lit(seed), "vertex_id"), "vertex_id").limit(k)
    return ranked.select("vertex_id")


def nearest_seed(edges: DataFrame, seeds: DataFrame, max_depth: int | None = 8) -> DataFrame:
    """Vertices reached from the seeds: ``vertex_id, centroid, depth``.

    ``edges`` holds directed edges ``src, dst``; ``seeds`` a column ``vertex_id``.
    A vertex gets the seed with fewest hops, at most ``max_depth`` (no limit when
    None), ties to the smallest seed id.

    The edges are saved partitioned by source and every round's new vertices by
    id, so the frontier join and the "already reached" anti-joins are
    co-partitioned; a round shuffles only its offers, combined per target first.
    The edges of very frequent sources are spread over all tasks instead.
    """
    graph = SavedEdges.save(edges.select("src", "dst").distinct())
    frontier = materialize_by(
        seeds.select(F.col("vertex_id").alias("id")).distinct().select("id", F.col("id").alias("centroid")),
        "id",
    )
    rounds = [frontier.withColumn("depth", F.lit(0))]
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        # Hash joins built on the frontier and on each round's table: the saved
        # edges are streamed, never re-sorted.
        offers = (
            graph.join(frontier.withColumnRenamed("id", "src"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("centroid").alias("centroid"))
        )
        for r in rounds:
            offers = offers.join(r.select("id").hint("shuffle_hash"), "id", "left_anti")
        fresh = materialize_by(offers, "id")
        if fresh.isEmpty():
            break
        rounds = _compact(rounds + [fresh.withColumn("depth", F.lit(depth))])
        frontier = fresh
    reached = _union_all(rounds)
    return reached.select(F.col("id").alias("vertex_id"), "centroid", F.col("depth").cast("int"))


def assign_vertices(adj: DataFrame, seeds: DataFrame, max_depth: int = 8) -> DataFrame:
    """Every listed vertex and every reached id with its nearest seed and depth.

    Listed vertices that no seed reaches keep NULL centroid and depth.
    """
    edges = arcs(adj)
    reached = nearest_seed(edges, seeds, max_depth)
    return listed_vertices(adj).join(reached, "vertex_id", "full").select("vertex_id", "centroid", "depth")


def improved_assignment(
    assignment: DataFrame, adj: DataFrame, new_lines: DataFrame, seeds: DataFrame, max_depth: int = 8
) -> DataFrame:
    """A nearest-seed assignment after lines, and perhaps seeds, were added to the graph.

    ``assignment`` holds for ``adj`` without ``new_lines``. Depths and, at equal depth, seeds
    can only get smaller. The new edges and seeds make the first offers; then only vertices
    that took a better one make offers to their neighbours, until none is better.
    """
    label = F.struct("depth", "centroid").alias("label")
    saved = assignment.where(F.col("centroid").isNotNull()).select(F.col("vertex_id").alias("id"), label)
    better = seeds.select(F.col("vertex_id").alias("id"), F.lit(0).alias("depth"), F.col("vertex_id").alias("centroid"))
    better = better.select("id", label)

    def offers(lines: DataFrame, frontier: DataFrame) -> DataFrame:
        near = frontier.where(F.col("label.depth") < max_depth).withColumnRenamed("id", "src")
        ways = lines.select(F.col("vertex_id").alias("src"), F.explode("adjacent").alias("id")).join(near, "src")
        return ways.where(F.col("id").isNotNull()).select(
            "id", F.struct((F.col("label.depth") + 1).alias("depth"), F.col("label.centroid").alias("centroid")).alias("label")
        )

    found, fresh = saved.limit(0), better.unionByName(offers(new_lines, saved))
    while True:
        known = saved.unionByName(found).groupBy("id").agg(F.min("label").alias("known"))
        fresh = fresh.groupBy("id").agg(F.min("label").alias("label")).join(known, "id", "left")
        fresh = materialize(fresh.where(F.col("known").isNull() | (F.col("label") < F.col("known"))).select("id", "label"))
        if fresh.isEmpty():
            break
        found = materialize(found.unionByName(fresh).groupBy("id").agg(F.min("label").alias("label")))
        fresh = offers(adj, fresh)
    changed = found.select(F.col("id").alias("vertex_id"), F.col("label.centroid").alias("c"), F.col("label.depth").alias("d"))
    listed = assignment.join(listed_vertices(new_lines), "vertex_id", "full")
    return listed.join(changed, "vertex_id", "full").select(
        "vertex_id", F.coalesce("c", "centroid").alias("centroid"), F.coalesce("d", "depth").alias("depth")
    )


def positive_seeds(seeds: DataFrame) -> DataFrame:
    """Drop seeds with id <= 0; they become ordinary vertices."""
    return seeds.where(F.col("vertex_id") > 0)


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    """Vertices per centroid; NULL gathers the unreached ones."""
    return assignment.groupBy("centroid").agg(F.count(F.lit(1)).alias("n_vertices"))


def depth_histogram(assignment: DataFrame) -> DataFrame:
    """Vertices per depth; NULL gathers the unreached ones."""
    return assignment.groupBy("depth").agg(F.count(F.lit(1)).alias("n_vertices"))


def round_progress(adj: DataFrame, assignment: DataFrame, max_depth: int = 8) -> DataFrame:
    """How the search advances: ``round, n_frontier, n_assigned, n_unassigned`` for every round.

    ``n_frontier`` vertices spread in a round and ``n_assigned`` are reached in it;
    ``n_unassigned`` listed vertices are left after it. Round 0 assigns the seeds.
    """
    never = max_depth + 1
    listed = listed_vertices(adj).withColumn("listed", F.lit(1))
    reached = assignment.join(listed, "vertex_id", "left").groupBy(
        F.coalesce("depth", F.lit(never)).cast("long").alias("id")
    ).agg(F.count(F.lit(1)).alias("n"), F.count("listed").alias("n_listed"))
    rounds = adj.sparkSession.range(never + 1).join(reached, "id", "left").fillna(0)
    # One row per round, so these windows see few rows whatever the graph's size.
    order = Window.orderBy("id")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return rounds.select(
        F.col("id").cast("int").alias("round"),
        F.lag("n", 1, 0).over(order).alias("n_frontier"),
        F.col("n").alias("n_assigned"),
        F.sum("n_listed").over(later).alias("n_unassigned"),
    ).where(F.col("round") <= max_depth)


def init_state(adj: DataFrame, seeds: DataFrame) -> DataFrame:
    """Starting state: merged neighbour lists; seeds are their own centroid at depth 0."""
    marked = seeds.select("vertex_id", F.col("vertex_id").alias("centroid")).distinct()
    return (
        merged_lines(adj)
        .join(marked, "vertex_id", "left")
        .select(
            "vertex_id",
            "adjacent",
            "centroid",
            F.when(F.col("centroid").isNotNull(), F.lit(0)).cast("int").alias("depth"),
        )
    )


def _labelled_edges(adj: DataFrame, assignment: DataFrame) -> DataFrame:
    """Edge occurrences with the centroid of each end (NULL when unassigned)."""
    occ = adj.select(F.col("vertex_id").alias("src"), F.explode("adjacent").alias("dst"))
    label = assignment.where(F.col("centroid").isNotNull()).select("vertex_id", "centroid")
    src = label.select(F.col("vertex_id").alias("src"), F.col("centroid").alias("from_centroid"))
    dst = label.select(F.col("vertex_id").alias("dst"), F.col("centroid").alias("to_centroid"))
    return occ.join(src, "src").join(dst, "dst", "left")


def cut_edges(adj: DataFrame, assignment: DataFrame) -> DataFrame:
    """Edge occurrences between different clusters, per ordered pair of centroids."""
    labelled = _labelled_edges(adj, assignment)
    return (
        labelled.where(F.col("to_centroid").isNotNull() & (F.col("from_centroid") != F.col("to_centroid")))
        .groupBy("from_centroid", "to_centroid")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )


def cluster_quality(adj: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per cluster: its size, edges kept inside and edges leaving it."""
    labelled = _labelled_edges(adj, assignment)
    inside = F.coalesce(F.col("to_centroid") == F.col("from_centroid"), F.lit(False))
    edges = labelled.groupBy(F.col("from_centroid").alias("centroid")).agg(
        F.count(F.when(inside, 1)).alias("internal_edges"),
        F.count(F.when(~inside, 1)).alias("leaving_edges"),
    )
    sizes = cluster_sizes(assignment.where(F.col("centroid").isNotNull()))
    return sizes.join(edges, "centroid", "left").select(
        "centroid",
        "n_vertices",
        F.coalesce("internal_edges", F.lit(0)).alias("internal_edges"),
        F.coalesce("leaving_edges", F.lit(0)).alias("leaving_edges"),
    )


def hop_distances(edges: DataFrame, sources: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Least hops from every source to every vertex it reaches: ``seed, vertex_id, hops``.

    Unlike ``nearest_seed`` each source keeps its own distances; the search state
    is one row per (source, reached vertex). Tables are co-partitioned as in
    ``nearest_seed``, so a round shuffles only its new (source, vertex) pairs.
    """
    graph = SavedEdges.save(edges.select("src", "dst").distinct())
    frontier = materialize_by(
        sources.select(F.col("vertex_id").alias("seed")).distinct().select("seed", F.col("seed").alias("id")),
        "id",
    )
    rounds = [frontier.withColumn("hops", F.lit(0))]
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (
            graph.join(frontier.withColumnRenamed("id", "src"), unique=False)
            .select("seed", F.col("dst").alias("id"))
            .distinct()
        )
        for r in rounds:
            step = step.join(r.select("seed", "id").hint("shuffle_hash"), ["seed", "id"], "left_anti")
        fresh = materialize_by(step, "id")
        if fresh.isEmpty():
            break
        rounds = _compact(rounds + [fresh.withColumn("hops", F.lit(depth))])
        frontier = fresh
    reached = _union_all(rounds)
    return reached.select("seed", F.col("id").alias("vertex_id"), F.col("hops").cast("int"))
