"""Plan shape: library queries run as JVM-side joins and aggregates.

No Cartesian product, no nested-loop join and no row-at-a-time Python UDF may
appear in a query plan. Scans read only the columns a query needs.
"""

import pytest

from graphloom.plans import follows, graphs, ingest
from graphloom.sources.tables import read_table

LAZY_QUERIES = [
    (follows, "following_histogram"),
    (follows, "follower_counts"),
    (follows, "top_followed_accounts"),
    (follows, "mutual_follow_pairs"),
    (follows, "daily_follow_counts"),
    (graphs, "adjacency_edge_list"),
    (graphs, "reverse_adjacency"),
    (graphs, "seeds_per_file"),
    (graphs, "random_seeds"),
    (graphs, "adjacency_two_hop_counts"),
    (ingest, "read_follows"),
    (ingest, "graph_lines_validation_report"),
    (ingest, "merge_follow_lines_into_edges"),
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_QUERIES, ids=[n for _, n in LAZY_QUERIES])
def test_no_cartesian_or_python_rows(spark, small_dir, scratch, module, name):
    fn = getattr(module, name)
    df = fn(spark, small_dir, str(scratch / "out")) if name == "merge_follow_lines_into_edges" else fn(spark, small_dir)
    plan = _plan(df)
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans a {word}"


def test_distinct_count_is_two_level(spark, small_dir):
    # A hot account is combined per (account, token) before its final count.
    plan = _plan(follows.follower_counts(spark, small_dir))
    assert "partial_count(distinct" in plan
    assert "Expand" not in plan
    assert read_table(spark, small_dir, "follow_edges").count() > 0
