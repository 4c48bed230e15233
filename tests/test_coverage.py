"""Balanced parts, covering accounts and covering seeds against plain Python."""

import random
from collections import Counter, defaultdict

import numpy as np

from graphloom.operators import balance
from graphloom.operators.joins import SavedEdges
from graphloom.plans import graphs


def test_balanced_parts_keep_both_bounds(spark, sf_dir):
    got = {r.vertex_id: r.part for r in graphs.balanced_graph_partition(spark, sf_dir).collect()}
    neighbours = defaultdict(set)
    for row in graphs._adj(spark, sf_dir).collect():
        neighbours[row.vertex_id] |= set()
        for other in row.adjacent or []:
            if other is not None:
                neighbours[row.vertex_id].add(other)
                neighbours[other].add(row.vertex_id)
    assert set(got) == set(neighbours)
    sizes, (low, high) = Counter(got.values()), balance.size_limits(len(got), 10)
    assert set(sizes) == set(range(10)) and min(sizes.values()) >= low and max(sizes.values()) <= high
    stray = cut = 0
    for vertex, others in neighbours.items():
        held = Counter(got[o] for o in others - {vertex})
        own = got[vertex]
        cut += sum(held.values()) - held[own]
        stray += sizes[own] > low and any(n > held[own] and sizes[p] < high for p, n in held.items())
    assert stray <= 0.01 * len(got)
    assert cut < 0.5 * sum(map(len, neighbours.values()))


def test_quotas_keep_the_limits():
    rng = np.random.default_rng(0)
    for _ in range(300):
        sizes = rng.integers(90, 111, 5)
        wanted = rng.integers(0, 60, (5, 5)) * (1 - np.eye(5, dtype=int))
        quota = balance.move_quotas(wanted, sizes, 90, 110)
        after = sizes - quota.sum(axis=1) + quota.sum(axis=0)
        assert (quota <= wanted).all() and (quota >= 0).all() and (after >= 90).all() and (after <= 110).all()


def test_moves_keep_the_counts_of_neighbours(spark):
    links = [(a, b) for a in range(12) for b in range(12) if a != b and (a * b) % 5 < 2]
    graph = SavedEdges.save(spark.createDataFrame(links, "src long, dst long"))
    start = spark.createDataFrame([(k, k % 3) for k in range(13)], "id long, part int")
    state = balance._with_neighbours(graph, start, 3)
    # Two vertices want to move from part 0 to 1 and one from 2 to 0; only the first of the two may.
    ranked = spark.createDataFrame([(0, 0, 1, 1), (3, 0, 1, 2), (5, 2, 0, 3)], "id long, part int, to int, pos long")
    wanted, quota = np.array([[0, 2, 0], [0, 0, 0], [1, 0, 0]]), np.array([[0, 1, 0], [0, 0, 0], [1, 0, 0]])
    moved = balance._moved(graph, state, ranked, wanted, quota)
    parts = {k: k % 3 for k in range(13)} | {0: 1, 5: 0}
    held = {k: [sum(b == k and parts[a] == part for a, b in links) for part in range(3)] for k in parts}
    assert {r.id: (r.part, r.held) for r in moved.collect()} == {k: (parts[k], held[k]) for k in parts}
