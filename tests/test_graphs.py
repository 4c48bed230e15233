from pathlib import Path

import pytest
from pyspark.sql import functions as F

from graphloom.operators import partition
from graphloom.plans import graphs as plans

SQL_DIR = Path(partition.__file__).parent

CASES = [
    "adjacency_edge_list",
    "out_degree_histogram",
    "in_degree_counts",
    "reverse_adjacency",
    "dangling_neighbors",
    "first_seeds",
    "seeds_per_file",
    "init_state",
    "bfs_step",
    "vertex_assignment",
    "partition_sizes",
    "partition_sizes_positive_only",
    "partition_sizes_per_file_seeds",
    "depth_histogram",
    "partition_cut_edges",
    "partition_quality",
    "single_source_hops",
    "multi_seed_distances",
    "adjacency_two_hop_counts",
]


def _adj(spark, lines):
    rows = []
    for n, line in enumerate(lines, start=1):
        ids = [int(x) for x in line.split(",")]
        rows.append((ids[0], ids[1:], "g-0.txt", n))
    return spark.createDataFrame(rows, "vertex_id long, adjacent array<long>, src_file string, line_no long")


def _clusters(assignment):
    out = {}
    for r in assignment.collect():
        out.setdefault(r.centroid, set()).add(r.vertex_id)
    return out


def test_partition_edge_cases(spark):
    # Tie: equal depth goes to the smaller seed.
    adj = _adj(spark, ["5,7,7,5,6", "3,7", "7,11"])
    got = _clusters(partition.assign_vertices(adj, partition.first_seeds(adj, 2)))
    assert got == {3: {3, 7, 11}, 5: {5, 6}}
    # Seed 0 spreads; with positive-only seeds it is captured.
    adj = _adj(spark, ["0,2", "1,0", "2"])
    seeds = partition.first_seeds(adj, 2)
    assert _clusters(partition.assign_vertices(adj, seeds)) == {0: {0, 2}, 1: {1}}
    pos = partition.positive_seeds(seeds)
    assert _clusters(partition.assign_vertices(adj, pos)) == {1: {0, 1, 2}}
    # Nearer beats smaller.
    adj = _adj(spark, ["1,2", "9,3", "2,3"])
    rows = {r.vertex_id: (r.centroid, r.depth) for r in partition.assign_vertices(adj, partition.first_seeds(adj, 2)).collect()}
    assert rows[3] == (9, 1)
    # Neighbour-only ids appear only when reached.
    adj = _adj(spark, ["1,2", "8,9"])
    rows = {r.vertex_id: (r.centroid, r.depth) for r in partition.assign_vertices(adj, partition.first_seeds(adj, 1)).collect()}
    assert rows == {1: (1, 0), 2: (1, 1), 8: (None, None)}
    # Depth limit on a chain 1 -> 2 -> ... -> 11.
    adj = _adj(spark, [f"{i},{i + 1}" for i in range(1, 11)] + ["11"])
    sizes = {r.centroid: r.n_vertices for r in partition.cluster_sizes(partition.assign_vertices(adj, partition.first_seeds(adj, 1))).collect()}
    assert sizes == {1: 9, None: 2}


def test_seed_file_order_and_random_seeds(spark, sf_dir):
    adj = _adj(spark, ["9,1", "1,9"])
    assert [r.vertex_id for r in partition.first_seeds(adj, 1).collect()] == [9]
    table = plans._adj(spark, sf_dir)
    a = {r.vertex_id for r in partition.random_seeds(table, 10, 42).collect()}
    b = {r.vertex_id for r in partition.random_seeds(table.repartition(5).orderBy(F.rand(3)), 10, 42).collect()}
    c = {r.vertex_id for r in partition.random_seeds(table, 10, 7).collect()}
    assert a == b and len(a) == 10 and a != c
    listed = {r.vertex_id for r in table.select("vertex_id").distinct().collect()}
    assert a <= listed


def test_random_seed_sizes_law(spark, sf_dir):
    sizes = plans.partition_sizes_random_seeds(spark, sf_dir).collect()
    seeds = {r.vertex_id for r in plans.random_seeds(spark, sf_dir).collect()}
    assert seeds <= {r.centroid for r in sizes}
    total = plans.vertex_assignment(spark, sf_dir).count()
    assert sum(r.n_vertices for r in sizes) == total


def test_round_progress(spark, sf_dir):
    # 1 -> 2 -> 3 with 3 listed, 4 reached but not listed, 8 out of reach.
    adj = _adj(spark, ["1,2", "2,3,4", "3", "8,9"])
    found = partition.round_progress(adj, partition.assign_vertices(adj, partition.first_seeds(adj, 1), 3), 3)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1, 3), (1, 1, 1, 2), (2, 1, 2, 1), (3, 2, 0, 1)]
    rows = sorted(plans.partition_round_progress(spark, sf_dir).collect())
    assert [r.round for r in rows] == list(range(9))
    total = plans.vertex_assignment(spark, sf_dir).count()
    assert sum(r.n_assigned for r in rows) + rows[-1].n_unassigned == total
