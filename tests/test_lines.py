from pathlib import Path

import pytest
from pyspark.sql import functions as F

from graphloom.plans import ingest, jobs
from graphloom.sources import lines as parsers
from graphloom.sources import text
from helpers import assert_same_rows

SQL_DIR = Path(jobs.__file__).parent

PLAN_CASES = {
    "read_follows": ingest.read_follows,
    "read_matrix": ingest.read_matrix,
    "read_adjacency": ingest.read_adjacency,
    "follow_lines_validation_report": ingest.follow_lines_validation_report,
    "matrix_lines_validation_report": ingest.matrix_lines_validation_report,
    "graph_lines_validation_report": ingest.graph_lines_validation_report,
    "late_follow_report": ingest.late_follow_report,
    "dedupe_follow_edges": ingest.dedupe_follow_edges,
    "follow_lines_quarantine": ingest.follow_lines_quarantine,
    "matrix_lines_quarantine": ingest.matrix_lines_quarantine,
    "graph_lines_quarantine": ingest.graph_lines_quarantine,
}


def _lines(spark, texts, file_name="landing/d/follows-0.csv"):
    rows = [(n, file_name, n, t) for n, t in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_follow_line_statuses(spark):
    df = _lines(spark, ["", "   ", "abc", "a,", "a,\r", " a ,x  y,z", "a,b\r", "a,٠١ 07"])
    follows, bad = parsers.parse_follow_lines(df)
    assert {r.line_id: r.reason for r in bad.collect()} == {1: "blank", 2: "blank", 3: "no_comma", 4: "no_follower", 5: "no_follower"}
    got = sorted((r.line_id, r.user_id, r.follower_id, r.pos) for r in follows.collect())
    assert got == sorted([(6, "a", "x", 1), (6, "a", "y", 2), (7, "a", "b", 1), (8, "a", "٠١", 1), (8, "a", "07", 2)])


def test_matrix_line_statuses(spark):
    texts = ["", "1,2", "1,x,3", "-1,2,3", "99999999999999999999,1,2", "1,2,abc", "1,2,NaN", " 1 ,\t2\t, +4.0 ,x",
             "1,2,1.300e+01\r", "1,2,inf", "1,2,−5", "1.5,2,3"]
    entries, bad = parsers.parse_matrix_lines(_lines(spark, texts, "incoming/M-000.txt"))
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert reasons == {1: "blank", 2: "too_few_fields", 3: "bad_index", 5: "bad_index", 6: "bad_value",
                       10: "bad_value", 11: "bad_value", 12: "bad_index"}
    got = {r.line_id: (r.i, r.j, r.v) for r in entries.collect()}
    assert got[4] == (-1, 2, 3.0) and got[8] == (1, 2, 4.0) and got[9] == (1, 2, 13.0)
    assert got[7][2] != got[7][2]
    _, bad = parsers.parse_matrix_lines(_lines(spark, ["1,2,3"], "incoming/X-000.txt"))
    assert [r.reason for r in bad.collect()] == ["unknown_matrix"]


def test_graph_line_statuses(spark):
    texts = ["1,2,", "3", "1,3", "", "1,,2", "4, 5, 06", "x123,4", "-7,8\r", "5,99999999999999999999", "# note", "9,2,,"]
    valid, bad = parsers.parse_graph_lines(_lines(spark, texts, "raw-graph/g-0.txt"))
    assert {r.line_id: r.reason for r in bad.collect()} == {4: "blank", 5: "bad_token", 7: "bad_token", 9: "overflow",
                                                          10: "bad_token", 11: "bad_token"}
    merged = {r.vertex_id: list(r.adjacent) for r in ingest.merged_lines(valid).collect()}
    assert merged == {1: [2, 3], 3: [], 4: [5, 6], -7: [8]}


def test_text_round_trips(spark, scratch):
    counts = spark.createDataFrame([("a b", 3), ("07", 1)], "follower_id string, n_following long")
    text.write_counts(counts, "follower_id", "n_following", str(scratch / "counts"))
    raw = sorted(r.value for r in spark.read.text(str(scratch / "counts")).collect())
    assert raw == ["07\t1", "a b\t3"]
    back, bad = text.read_counts(spark, str(scratch / "counts"))
    assert sorted(tuple(r) for r in back.collect()) == [("07", 1), ("a b", 3)] and bad.count() == 0
    cells = spark.createDataFrame([(0, 1, 16777217.0), (3, 2, 0.0), (1, 1, float("nan"))], "i long, j long, v double")
    text.write_matrix_cells(cells, str(scratch / "cells"))
    raw = sorted(r.value for r in spark.read.text(str(scratch / "cells")).collect())
    assert raw == ["(0,1)\t1.6777217E7", "(1,1)\tNaN", "(3,2)\t0.0"]
    back, _ = text.read_matrix_cells(spark, str(scratch / "cells"))
    got = sorted((r.i, r.j, r.v) for r in back.collect() if r.v == r.v)
    assert got == [(0, 1, 16777217.0), (3, 2, 0.0)]
    lines = spark.createDataFrame([("(1, 2)\t 3.5",), ("(1,2)3",), ("x\t1",)], "value string")
    good, bad = text.parse_cell_lines(lines)
    assert [tuple(r) for r in good.collect()] == [(1, 2, 3.5)] and bad.count() == 2


def test_jobs_refuse_existing_output(spark, small_dir, scratch):
    out = scratch / "exists"
    out.mkdir()
    with pytest.raises(FileExistsError):
        jobs.following_distribution_job(spark, small_dir, str(out))
    with pytest.raises(FileExistsError):
        jobs.graph_partition_job(spark, small_dir, str(out))


def test_following_job_writes_both_stages(spark, small_dir, scratch):
    out = str(scratch / "fd")
    hist = jobs.following_distribution_job(spark, small_dir, out)
    counts = spark.read.text(f"{out}/counts")
    total = counts.select(F.sum(F.split("value", "\t").getItem(1).cast("long"))).first()[0]
    assert total == sum(r.n_following * r.n_users for r in hist.collect())
    assert spark.read.parquet(f"{out}/quarantine").columns == ["line_id", "file_name", "line_no", "reason"]
    # The second stage alone, rerun on the saved counts, gives the same histogram.
    again = jobs.rebuild_histogram(spark, f"{out}/counts", str(scratch / "fd2"))
    assert_same_rows(again, hist)


def test_graph_partition_restart(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/graph_lines.parquet")
    full = jobs.run_graph_partition(lines, str(scratch / "full"))
    for stop in (0, 3, 8):
        out = str(scratch / f"stopped-{stop}")

        def halt(r, stop=stop):
            if r == stop:
                raise KeyboardInterrupt

        with pytest.raises(KeyboardInterrupt):
            jobs.run_graph_partition(lines, out, on_round=halt)
        # A half-written next round: files without a commit marker.
        if stop < 8:
            partial = Path(out) / "state" / f"round-{stop + 1:03d}-partial"
            partial.mkdir(parents=True)
            (partial / "part-00000.parquet").write_bytes(b"not parquet")
        resumed = jobs.run_graph_partition(lines, out, resume=True)
        assert_same_rows(resumed, full)
        for r in range(stop + 1):
            saved = spark.read.parquet(jobs.saved_round(spark, f"{out}/state", r))
            ref = spark.read.parquet(jobs.saved_round(spark, str(scratch / "full" / "state"), r))
            assert_same_rows(saved.select("vertex_id", F.concat_ws(",", "adjacent"), "centroid", "depth"),
                             ref.select("vertex_id", F.concat_ws(",", "adjacent"), "centroid", "depth"))


def test_text_files_get_line_numbers(spark, scratch):
    folder = scratch / "graph"
    folder.mkdir()
    # Made-up graph files; the long one spans several read splits.
    (folder / "g-0.txt").write_text("".join(f"{i},{i + 1}\n" for i in range(1, 3001)))
    (folder / "g-1.txt").write_text("5,6\r\nbad,line\n\n7\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = text.read_text_lines(spark, str(folder))
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got[("g-0.txt", 1)] == "1,2" and got[("g-0.txt", 3000)] == "3000,3001"
    assert all(got[("g-0.txt", n)] == f"{n},{n + 1}" for n in range(1, 3001))
    assert [got[("g-1.txt", n)] for n in range(1, 5)] == ["5,6", "bad,line", "", "7"]
    valid, bad = parsers.read_adjacency_file(spark, str(folder))
    assert valid.count() == 3002 and sorted(r.reason for r in bad.collect()) == ["bad_token", "blank"]


def test_sort_by_key_text_order(spark):
    from graphloom.operators.follows import sort_by_key

    df = spark.createDataFrame([(2, 1), (10, 1)], "n_following long, n_users long")
    assert [r.n_following for r in sort_by_key(df, ["n_following"]).collect()] == [2, 10]
    assert [r.n_following for r in sort_by_key(df, ["n_following"], as_text=True).collect()] == [10, 2]


def test_command_line_jobs(spark, scratch):
    from graphloom.__main__ import main

    # Made-up inputs in the original text formats.
    (scratch / "follows.txt").write_text("a,x\nb,x\nb,x y\nbroken\n")
    (scratch / "m.txt").write_text("0,0,2\n0,1,1\n1,5,9\n")
    (scratch / "n.txt").write_text("0,0,3\n1,0,-6\n0,2,1\n")
    (scratch / "graph.txt").write_text("1,2,3\n2,4\n9,8\n")
    main(["following-distribution", str(scratch / "follows.txt"), str(scratch / "fd")])
    hist = sorted(r.value for r in spark.read.text(str(scratch / "fd" / "histogram")).collect())
    assert hist == ["1\t1", "3\t1"]
    main(["matrix-product", str(scratch / "m.txt"), str(scratch / "n.txt"), str(scratch / "mp")])
    cells = sorted(r.value for r in spark.read.text(str(scratch / "mp" / "product")).collect())
    assert cells == ["(0,0)\t0.0", "(0,2)\t2.0"]
    main(["graph-partition", str(scratch / "graph.txt"), str(scratch / "gp"), "--seeds", "1"])
    sizes = sorted(r.value for r in spark.read.text(str(scratch / "gp" / "sizes")).collect())
    assert sizes == ["-1\t1", "1\t4"]


def test_carriage_return_inside_a_field_is_not_a_number(spark):
    from graphloom.functions import text

    # Made-up fields: a line break after a number, and clean numbers.
    rows = spark.createDataFrame([("3\r",), ("3\n",), ("3",), ("-7",)], "v string")
    got = rows.select(text.is_integer_text("v"), text.strip_blanks("v")).collect()
    assert [r[0] for r in got] == [False, False, True, True]
    assert got[0][1] == "3\r"


def test_count_beyond_64_bits_is_quarantined(spark):
    from graphloom.sources.text import parse_count_lines

    lines = spark.createDataFrame([("x\t99999999999999999999",), ("y\t3",)], "value string")
    good, bad = parse_count_lines(lines)
    assert [tuple(r) for r in good.collect()] == [("y", 3)]
    assert [r.line for r in bad.collect()] == ["x\t99999999999999999999"]
