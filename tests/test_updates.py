"""Saved results that grow file by file against results worked out at once."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphloom.operators import matrix, partition
from graphloom.plans import updates
from graphloom.plans.jobs import size_lines
from graphloom.sources.text import write_counts
from helpers import assert_same_rows

LINES = "vertex_id long, adjacent array<long>, src_file string, line_no long"


def test_product_updates(spark, scratch):
    rng = random.Random(1)
    # Made-up entries: repeated coordinates, missing and odd values, and a file that holds nothing usable.
    rows = [
        ("MN"[rng.random() < 0.4], rng.randrange(6), rng.randrange(6), rng.choice([1.0, -1.0, 2.5, 0.0, None]), f"f{rng.randrange(3)}")
        for _ in range(120)
    ]
    rows += [("M", 1, 1, None, "f3"), ("N", 9, 2, float("nan"), "f2"), ("M", 0, 9, 1.0, "f0"), ("X", 1, 1, 1.0, "f1")]
    entries = spark.createDataFrame(rows, "matrix string, i long, j long, v double, src_file string").cache()
    store = updates.save_product(entries.where("src_file = 'f0'"), str(scratch / "product"))
    for files in (["f1"], ["f1", "f2"], ["f3"], ["f0", "f2", "f3"]):
        updates.update_product(store, entries.where(F.col("src_file").isin(files)))
    assert len(store.versions()) == 4
    usable = entries.where("v is not null")
    want = matrix.multiply(*(usable.where(F.col("matrix") == m).select("i", "j", "v") for m in "MN"))
    assert_same_rows(store.last("cells"), want)


def test_updated_rows_stay_together(spark, scratch):
    # Products are summed where they are made and not shuffled, so all cells of a row are in one file.
    rng = random.Random(2)
    rows = [(name, rng.randrange(20), rng.randrange(20), 1.0, f"f{n % 2}") for name in "MN" for n in range(200)]
    entries = spark.createDataFrame(rows, "matrix string, i long, j long, v double, src_file string")
    store = updates.save_product(entries.where("src_file = 'f0'"), str(scratch / "product"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cells = updates.update_product(store, entries.where("src_file = 'f1'"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    places = cells.select("i", F.input_file_name().alias("file")).distinct().collect()
    assert len(places) == len({row.i for row in places})
    assert len({row.file for row in places}) > 1


@pytest.mark.parametrize("first", ["b", "c"])
def test_partition_updates(spark, scratch, first):
    rng = random.Random(ord(first))
    rows = [
        (rng.randrange(60), rng.choice([None, [], [rng.randrange(70) for _ in range(rng.randint(1, 2))]]), rng.choice("abc"), n)
        for n in range(90)
    ]
    rows += [(70, [None, 3], "c", 100), (71, [71], "b", 101)]
    adj = spark.createDataFrame(rows, LINES).cache()
    store = updates.save_partition(adj.where(F.col("src_file") == first), str(scratch / "graph"), 4, 5)
    # The files sort in another order than they arrive, so seeds are replaced too.
    for name in [f for f in "cba" if f != first] + ["a"]:
        updates.update_partition(store, adj.where(F.col("src_file") == name), 4, 5)
    assert len(store.versions()) == 3
    want = partition.assign_vertices(adj, partition.first_seeds(adj, 4), 5)
    got = store.last("assignment")
    assert_same_rows(got, want.where("vertex_id is not null"))


def test_new_file_only_brings_seeds_closer(spark, scratch):
    adj = spark.createDataFrame(
        [(1, [2], "a", 1), (2, [3], "a", 2), (3, [4], "a", 3), (4, [5], "a", 4), (9, [], "a", 5), (1, [4], "b", 1), (8, [9], "b", 2)],
        LINES,
    )
    store = updates.save_partition(adj.where("src_file = 'a'"), str(scratch / "graph"), 1, 3)
    got = {r.vertex_id: (r.centroid, r.depth) for r in updates.update_partition(store, adj, 1, 3).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 1), 5: (1, 2), 9: (None, None), 8: (None, None)}


@pytest.mark.parametrize(
    "sizes, want",
    [
        ([(-1, 4), (3, 2)], ["-1\t0", "-1\t4", "3\t2"]),
        ([(-5, 1), (None, 7), (10, 2), (9, 1)], ["-5\t1", "-1\t7", "9\t1", "10\t2"]),
        ([(-1, 4), (None, 1)], ["-1\t1", "-1\t4"]),
        ([(2, 4)], ["2\t4"]),
    ],
)
def test_size_lines_tell_seed_minus_one_from_unreached_vertices(spark, scratch, sizes, want):
    table = spark.createDataFrame(sizes, "centroid long, n_vertices long")
    write_counts(size_lines(table), "centroid", "n_vertices", str(scratch / "sizes"))
    parts = sorted((scratch / "sizes").glob("part-*"))
    assert [line for part in parts for line in part.read_text().splitlines()] == want


def test_follower_lines_fold_into_links_and_counts(spark, scratch):
    schema = "line_id long, file_name string, line_no long, line string, event_at timestamp_ntz, landed_at timestamp_ntz"
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    # Made-up lines: every file lands on a day of its own; some lines are malformed, lack a time or land twice.
    rows, expected, times = [], Counter(), {}
    for day in range(5):
        for number in range(30):
            user, followers = f"u{rng.randrange(6)}", [f"f{rng.randrange(9)}" for _ in range(rng.randrange(4))]
            event = None if rng.random() < 0.2 else start + dt.timedelta(hours=rng.randrange(900))
            line = (f"f{day}", number, f" {user} ,{' '.join(followers)}" if followers else user, event)
            for copy in range(rng.choice([1, 1, 2])):
                rows.append((len(rows), *line, start + dt.timedelta(days=day, hours=copy)))
            for follower in followers:
                expected[user, follower] += 1
                times.setdefault((user, follower), []).extend([event] if event else [])
    lines = spark.createDataFrame(rows, schema).cache()
    links = updates.link_store(spark, str(scratch / "links"))
    saved = spark.createDataFrame([("f1", 7), ("old", 2)], "follower_id string, n_following int")
    counts = updates.save_counts(saved, str(scratch / "counts"))
    for files in (["f0"], ["f1", "f2"], ["f1", "f2"], ["f0", "f3", "f4"]):
        landed = lines.where(F.col("file_name").isin(files))
        folded, counted = updates.fold_follow_lines(links, landed), updates.update_counts(counts, landed)
    got = {(r.user_id, r.follower_id): (r.n_follows, r.first_event_at, r.last_event_at) for r in folded.collect()}
    assert got == {
        link: (n, min(times[link], default=None), max(times[link], default=None)) for link, n in expected.items()
    }
    per_follower = Counter({"f1": 7, "old": 2})
    for (_, follower), n in expected.items():
        per_follower[follower] += n
    assert {r.follower_id: r.n_following for r in counted.collect()} == per_follower
    assert links.read("quarantine").count() == len({row[1:3] for row in rows if "," not in row[3]})

    # One account's links are read, and updated, without the parts of the others.
    one = spark.createDataFrame([("u1",)], "user_id string")
    before = set(links.folders("links"))
    assert len(links.folders("links", one)) == 1 < len(before)
    assert {link for link in expected if link[0] == "u1"} <= {r[:2] for r in links.read("links", one).collect()}
    updates.fold_follow_lines(links, spark.createDataFrame([(999, "f9", 1, "u1,f1", None, start)], schema))
    assert len(before - set(links.folders("links"))) == 1
    with pytest.raises(FileExistsError):
        updates.link_store(spark, links.path)
