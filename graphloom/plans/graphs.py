"""Graph reports and seed partitioning over a stored ``adjacency`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import adjacency, algorithms, balance, coverage, partition
from graphloom.sources.tables import read_table

SEEDS = 10
MAX_DEPTH = 8


def _adj(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "adjacency")


def _assignment(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    adj = _adj(spark, base_dir)
    return adj, partition.assign_vertices(adj, partition.first_seeds(adj, SEEDS), MAX_DEPTH)


def adjacency_edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct directed edges with the times each is listed."""
    return adjacency.edge_list(_adj(spark, base_dir))


def out_degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed vertices per out-degree."""
    return adjacency.out_degree_histogram(_adj(spark, base_dir))


def in_degree_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming edges and distinct sources of every linked id."""
    return adjacency.in_degree_counts(_adj(spark, base_dir))


def reverse_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct sources of every linked id."""
    return adjacency.reverse_adjacency(_adj(spark, base_dir))


def dangling_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked ids that never start a line."""
    return adjacency.dangling_neighbors(_adj(spark, base_dir))


def first_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 10 vertices in file order."""
    return partition.first_seeds(_adj(spark, base_dir), SEEDS)


def seeds_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 10 vertices of each graph file."""
    return partition.seeds_per_file(_adj(spark, base_dir), SEEDS)


def random_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 vertices drawn at random with seed number 42."""
    return partition.random_seeds(_adj(spark, base_dir), SEEDS, 42)


def init_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starting partition state: merged lists, seeds as their own centroid."""
    adj = _adj(spark, base_dir)
    return partition.init_state(adj, partition.first_seeds(adj, SEEDS))


def bfs_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One search round from the seeds."""
    adj = _adj(spark, base_dir)
    return partition.assign_vertices(adj, partition.first_seeds(adj, SEEDS), 1)


def vertex_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest seed within 8 hops, with the hop count, for every vertex."""
    return _assignment(spark, base_dir)[1]


def partition_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes around the first 10 vertices."""
    return partition.cluster_sizes(_assignment(spark, base_dir)[1])


def partition_sizes_positive_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes when only seeds with positive ids spread."""
    adj = _adj(spark, base_dir)
    seeds = partition.positive_seeds(partition.first_seeds(adj, SEEDS))
    return partition.cluster_sizes(partition.assign_vertices(adj, seeds, MAX_DEPTH))


def partition_sizes_random_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes around 10 random seeds."""
    adj = _adj(spark, base_dir)
    seeds = partition.random_seeds(adj, SEEDS, 42)
    return partition.cluster_sizes(partition.assign_vertices(adj, seeds, MAX_DEPTH))


def partition_sizes_per_file_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes when every file contributes its first 10 vertices."""
    adj = _adj(spark, base_dir)
    seeds = partition.seeds_per_file(adj, SEEDS).select("vertex_id").distinct()
    return partition.cluster_sizes(partition.assign_vertices(adj, seeds, MAX_DEPTH))


def depth_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices per hop distance to their nearest seed."""
    return partition.depth_histogram(_assignment(spark, base_dir)[1])


def partition_round_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices that spread, are reached and are left over in each round of the search."""
    adj, assignment = _assignment(spark, base_dir)
    return partition.round_progress(adj, assignment, MAX_DEPTH)


def partition_cut_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges between clusters per ordered pair of centroids."""
    adj, assignment = _assignment(spark, base_dir)
    return partition.cut_edges(adj, assignment)


def partition_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, internal and leaving edges of every cluster."""
    adj, assignment = _assignment(spark, base_dir)
    return partition.cluster_quality(adj, assignment)


def single_source_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hop distance from the first listed vertex, with no depth limit."""
    adj = _adj(spark, base_dir)
    source = partition.first_seeds(adj, 1).select("vertex_id")
    hops = partition.hop_distances(adjacency.arcs(adj), source, None)
    return hops.select("vertex_id", "hops")


def multi_seed_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hop distance to every seed reaching a vertex within 8 hops."""
    adj = _adj(spark, base_dir)
    seeds = partition.first_seeds(adj, SEEDS).select("vertex_id")
    return partition.hop_distances(adjacency.arcs(adj), seeds, MAX_DEPTH)


def _adjacency_graph(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every vertex_id and listed id) and distinct directed edges."""
    edges = adjacency.arcs(adj)
    nodes = adj.select(F.col("vertex_id").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return nodes, edges


def graph_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank over the directed adjacency graph."""
    nodes, edges = _adjacency_graph(_adj(spark, base_dir))
    return algorithms.pagerank(nodes, edges).withColumnRenamed("id", "vertex_id")


def graph_weak_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vertex with the smallest id in its weakly connected component."""
    nodes, edges = _adjacency_graph(_adj(spark, base_dir))
    return algorithms.weak_components(nodes, edges).withColumnRenamed("id", "vertex_id")


def adjacency_two_hop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed two-edge path counts between every pair of vertices."""
    return adjacency.two_hop_counts(_adj(spark, base_dir))


def balanced_graph_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 parts of nearly equal size with few links between them, to spread the graph over workers."""
    nodes, edges = _adjacency_graph(_adj(spark, base_dir))
    return balance.balanced_parts(nodes, edges, 10).withColumnRenamed("id", "vertex_id")


def covering_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest seeds from which every vertex can be reached."""
    nodes, edges = _adjacency_graph(_adj(spark, base_dir))
    return coverage.covering_seeds(nodes.where(F.col("id").isNotNull()), edges.where(F.col("dst").isNotNull()))
