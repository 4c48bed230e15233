import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphloom.operators import algorithms, joins, partition
from graphloom.operators.joins import SavedEdges

# One source holds half of all edges.
HUB = [(0, d) for d in range(1, 2001)]
REST = [(s, (7 * s + k) % 4000 + 1) for s in range(1, 1001) for k in range(2)]


def test_frequent_source_is_spread(spark):
    saved = SavedEdges.save(spark.createDataFrame(HUB + REST, "src long, dst long"))
    assert [row.src for row in saved.frequent.collect()] == [0]
    parts = Counter()
    for side in (saved.by_source, saved.spread):
        parts.update({r.p: r["count"] for r in side.groupBy(F.spark_partition_id().alias("p")).count().collect()})
    assert sum(parts.values()) == 4000 and max(parts.values()) <= 2 * 4000 / 8


def test_loops_with_a_frequent_source(spark):
    edges = spark.createDataFrame(HUB + REST, "src long, dst long")
    found = partition.nearest_seed(edges, spark.createDataFrame([(0,), (3,)], "vertex_id long"), max_depth=None)
    near, reach, frontier = {0: (0, 0), 3: (3, 0)}, {0: 0}, {0}
    for depth in range(1, 20):
        offers = {}
        for s, d in HUB + REST:
            if s in near and near[s][1] == depth - 1 and d not in near:
                offers[d] = min(offers.get(d, near[s][0]), near[s][0])
        near |= {d: (seed, depth) for d, seed in offers.items()}
        frontier = {d for s, d in HUB + REST if s in frontier} - set(reach)
        reach |= dict.fromkeys(frontier, depth)
    assert {r.vertex_id: (r.centroid, r.depth) for r in found.collect()} == near
    hops = partition.hop_distances(edges, spark.createDataFrame([(0,)], "vertex_id long"))
    assert {r.vertex_id: r.hops for r in hops.collect()} == reach


def test_pagerank_with_a_frequent_source(spark):
    # Every other node has a link back, so the hub's rank r solves r = 0.15 / n + 0.85 * (1 - r).
    star = [(0, d) for d in range(1, 101)] + [(d, 0) for d in range(1, 101)]
    edges = spark.createDataFrame(star, "src long, dst long")
    rank = {r.id: r["rank"] for r in algorithms.pagerank(edges.select(F.col("src").alias("id")), edges).collect()}
    hub = (0.15 / 101 + 0.85) / 1.85
    assert abs(rank[0] - hub) < 1e-4 and abs(rank[50] - (1 - hub) / 100) < 1e-6


@pytest.mark.parametrize("common", [0, 60])
def test_row_join_keeps_the_results_of_a_row_in_one_task(spark, monkeypatch, common):
    monkeypatch.setattr(joins, "COMMON_ROWS", common)
    monkeypatch.setattr(joins, "JOINED_ROWS", 500)
    monkeypatch.setattr(joins, "LIST_ROWS", 20)
    # Key 0 is frequent on both sides, one row in 50 has no key, and some rows occur twice.
    key = F.expr("CASE WHEN id % 50 = 1 THEN NULL WHEN id % 4 = 0 THEN 0 ELSE id % 37 END").alias("k")
    left = spark.range(400).select((F.col("id") % 30).alias("f"), key)
    right = spark.range(300).select(key, (F.col("id") % 90).alias("c"))
    joined = joins.row_join(left, right, "k", "f")
    wanted = left.join(right, "k")
    assert sorted(joined.select("k", "f", "c").collect()) == sorted(wanted.select("k", "f", "c").collect())
    assert joined.select("f", F.spark_partition_id()).distinct().count() == 30
    # Summing the results moves none of them.
    before, after = (df._jdf.queryExecution().executedPlan().toString().count("Exchange hash") for df in (
        joined, joined.groupBy(joins.PART, "f", "c").count()
    ))
    assert before == after


def test_chained_components_take_few_turns(spark, monkeypatch):
    turns = []
    search = algorithms._min_reaching
    monkeypatch.setattr(algorithms, "_min_reaching", lambda *args: turns.append(1) or search(*args))
    # Pairs 0-1, 2-3, ... lead to each other in id order.
    arcs = [(v, v ^ 1) for v in range(12)] + [(v, v + 1) for v in range(1, 11, 2)]
    nodes = spark.range(12)
    found = algorithms.strong_components(nodes, spark.createDataFrame(arcs, "src long, dst long")).collect()
    assert {row.id: row.component for row in found} == {v: v - v % 2 for v in range(12)} and len(found) == 12
    assert len(turns) <= 2


def test_core_numbers_keep_their_values_partitioned(spark, monkeypatch):
    saved = []
    save = algorithms.materialize_by
    monkeypatch.setattr(algorithms, "materialize_by", lambda df, key: saved.append(df) or save(df, key))
    ring = spark.range(40).select(F.col("id").alias("src"), ((F.col("id") + 1) % 40).alias("dst"))
    assert {row.core for row in algorithms.core_numbers(spark.range(40), ring).collect()} == {2}
    assert len(saved) >= 2
    assert "BroadcastHashJoin" not in saved[-1]._jdf.queryExecution().executedPlan().toString()
