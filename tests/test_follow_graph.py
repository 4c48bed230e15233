from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.operators import algorithms
from graphloom.operators.follows import follow_arcs, follow_nodes
from graphloom.plans import graphs
from graphloom.sources.tables import read_table


def _graph(spark, small_dir):
    edges = read_table(spark, small_dir, "follow_edges")
    nodes = sorted(r.node for r in follow_nodes(edges).collect())
    arcs = [(r.src, r.dst) for r in follow_arcs(edges).collect()]
    return nodes, arcs


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def _tarjan(nodes, arcs):
    out = defaultdict(list)
    for a, b in arcs:
        out[a].append(b)
    index, low, on, stack, comp = {}, {}, set(), [], {}
    counter = [0]
    for root in nodes:
        if root in index:
            continue
        work = [(root, 0)]
        while work:
            v, i = work.pop()
            if i == 0:
                index[v] = low[v] = counter[0]
                counter[0] += 1
                stack.append(v)
                on.add(v)
            succ = out[v]
            if i < len(succ):
                work.append((v, i + 1))
                w = succ[i]
                if w not in index:
                    work.append((w, 0))
                elif w in on:
                    low[v] = min(low[v], index[w])
                continue
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                for w in members:
                    comp[w] = min(members)
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[v])
    return comp


def test_triangles_small_cases(spark):
    # Two triangles sharing an edge, plus a repeated and a reversed edge.
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (2, 4), (4, 3), (3, 2), (1, 2)], "src long, dst long")
    assert algorithms.triangle_count(edges) == 2


def test_encoding_keeps_string_order(spark):
    names = ["b", "a", "10", "9", "٠", "Z", "a b"]
    df = spark.createDataFrame([(x,) for x in names], "node string").repartition(3)
    codes = sorted((r.id, r.node) for r in algorithms.encode_nodes(df).collect())
    assert [n for _, n in codes] == sorted(names)


def test_graph_components_and_pagerank(spark, small_dir):
    adj = read_table(spark, small_dir, "adjacency")
    pairs = [(r.src, r.dst) for r in adj.select(F.col("vertex_id").alias("src"), F.explode("adjacent").alias("dst")).collect()]
    nodes = sorted({r.vertex_id for r in adj.select("vertex_id").collect()} | {b for _, b in pairs})
    got = {r.vertex_id: r.component for r in graphs.graph_weak_components(spark, small_dir).collect()}
    assert got == _union_find(nodes, pairs)
    ranks = graphs.graph_pagerank(spark, small_dir).collect()
    assert len(ranks) == len(nodes)
    assert sum(r.rank for r in ranks) == pytest.approx(1.0, rel=1e-9)
