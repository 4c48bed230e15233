from pathlib import Path

import pytest

from graphloom.operators import follows
from graphloom.sources.tables import read_table
from helpers import assert_same_rows

SQL_DIR = Path(follows.__file__).parent

CASES = {
    "following_counts": follows.following_counts,
    "following_histogram": follows.following_histogram,
    "follower_counts": follows.follower_counts,
    "follower_histogram": follows.follower_histogram,
    "top_followed_accounts": follows.top_followed_accounts,
    "distinct_following_distribution": follows.distinct_following_distribution,
    "duplicate_follow_edges": follows.duplicate_follow_edges,
    "mutual_follow_pairs": follows.mutual_follow_pairs,
    "daily_follow_counts": follows.daily_follow_counts,
    "histogram_text_order": follows.histogram_text_order,
}


def test_edge_cases(spark):
    # Direction, repeats and tokens: the second field is the follower.
    rows = [
        ("a", "x", 1), ("b", "x", 2), ("b", "x", 3), ("a", "y", 4),
        ("a", "7 07", 5), ("b", "7", 6), ("c", None, 7), (None, "z", 8), ("d", " \t ", 9),
    ]
    edges = spark.createDataFrame(rows, "user_id string, follower_id string, edge_id long")
    counts = {r.follower_id: r.n_following for r in follows.following_counts(edges).collect()}
    assert counts == {"x": 3, "y": 1, "7": 2, "07": 1, "z": 1}
    hist = sorted(tuple(r) for r in follows.following_histogram(edges).collect())
    assert hist == [(1, 3), (2, 1), (3, 1)]
    # Law: n_following x n_users sums to the number of tokens.
    assert sum(a * b for a, b in hist) == 8
    fc = {r.account: (r.n_follows, r.n_followers) for r in follows.follower_counts(edges).collect()}
    assert fc == {"a": (4, 4), "b": (3, 2)}


def test_repartition_invariance(spark, small_dir):
    edges = read_table(spark, small_dir, "follow_edges")
    a = follows.following_histogram(edges)
    b = follows.following_histogram(edges.repartition(7))
    assert_same_rows(a, b)
