"""Follower lines written as a graph that the partition job reads."""

import pytest

from graphloom.plans import jobs


def test_follower_lines_become_a_graph(spark, scratch):
    # Made-up lines: a repeated line, a self-follow, ids with signs, zeros in front or too many digits, one malformed.
    texts = ["1,3 2", "1,3 2", " 1 ,1 10\r", "2,007 +4 0", "x,1", "3,99999999999999999999", "9223372036854775807,2", "5"]
    lines = spark.createDataFrame(
        [(i, "in/a", i, text) for i, text in enumerate(texts)], "line_id long, file_name string, line_no long, line string"
    )
    out = str(scratch / "graph")
    got = {r.vertex_id: r.adjacent for r in jobs.run_follow_adjacency(lines, out).collect()}
    assert got == {1: [1, 2, 3, 10], 2: [0], 9223372036854775807: [2]}
    assert sorted(r.value for r in spark.read.text(f"{out}/graph").collect()) == ["1,1,2,3,10", "2,0", "9223372036854775807,2"]
    assert sorted(r.follower_id for r in spark.read.parquet(f"{out}/unusable").collect()) == ["+4", "007", "1", "9" * 20]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(7, "in/a", 7, "no_comma")]
    with pytest.raises(FileExistsError):
        jobs.run_follow_adjacency(lines, out)
