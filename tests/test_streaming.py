import datetime as dt
from graphloom.streaming import tables as table_streams
from helpers import assert_same_rows

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _line(line_id, file_name, line_no, text, event_h, landed_h):
    event = None if event_h is None else T0 + dt.timedelta(hours=event_h)
    return (line_id, file_name, line_no, text, event, T0 + dt.timedelta(hours=landed_h))


# Made-up landing files: the second batch repeats a line of the first (a copy
# landing later) and holds a copy of its own line with a later landed_at.
BATCH_1 = [
    _line(1, "landing/a.csv", 1, "u1,f1 f2", 0, 1),
    _line(2, "landing/a.csv", 2, "u2,f1\r", 1, 1),
    _line(3, "landing/a.csv", 3, "no comma here", 1, 1),
    _line(4, "landing/a.csv", 4, "u3,", None, 1),
]
BATCH_2 = [
    _line(5, "landing/a.csv", 1, "u1,f1 f2", 0, 30),
    _line(6, "landing/b.csv", 1, "u4,f3", 2, 31),
    _line(7, "landing/b.csv", 1, "u4,f3", 2, 32),
    _line(8, "landing/b.csv", 2, "   ", 3, 31),
]


def test_adjacency_and_matrix_upserts(spark, scratch):
    schema = table_streams.GRAPH_LINES_SCHEMA
    landing = str(scratch / "graph")
    # Lines arrive out of file order; the merged list must follow file order.
    spark.createDataFrame([(1, "g-1.txt", 5, "7,9"), (2, "g-1.txt", 9, "x,1")], schema).write.parquet(f"{landing}/p1")
    spark.createDataFrame([(3, "g-0.txt", 2, "7,3,"), (4, "g-1.txt", 1, "8")], schema).write.parquet(f"{landing}/p2")
    table, ckpt = str(scratch / "adj"), str(scratch / "adj-ckpt")
    stream = table_streams.line_stream(spark, f"{landing}/*", schema)
    for q in table_streams.start_adjacency_upsert(stream, table, ckpt):
        q.awaitTermination()
    got = {r.vertex_id: list(r.adjacent) for r in table_streams.read_adjacency_table(spark, table).collect()}
    assert got == {7: [3, 9], 8: []}
    bad = [(r.line_id, r.reason) for r in table_streams.read_quarantine(spark, table).collect()]
    assert bad == [(2, "bad_token")]

    landing = str(scratch / "matrix")
    spark.createDataFrame([(1, "in/M-0.txt", 1, "0,0,2"), (2, "in/M-0.txt", 2, "0,0,-2"), (3, "in/N-0.txt", 1, "1,1,NaN")],
                          schema).write.parquet(f"{landing}/p1")
    spark.createDataFrame([(4, "in/M-0.txt", 3, "0,0,5"), (5, "in/N-0.txt", 2, "bad")], schema).write.parquet(f"{landing}/p2")
    table, ckpt = str(scratch / "cells"), str(scratch / "cells-ckpt")
    stream = table_streams.line_stream(spark, f"{landing}/*", schema)
    for q in table_streams.start_matrix_accumulate(stream, table, ckpt):
        q.awaitTermination()
    rows = {(r.matrix, r.i, r.j): (r.v, r.n_entries) for r in table_streams.read_matrix_cells_table(spark, table).collect()}
    assert rows[("M", 0, 0)] == (5.0, 3)
    v, n = rows[("N", 1, 1)]
    assert v != v and n == 1
    assert_same_rows(spark.createDataFrame([(len(rows),)], "n long"), spark.createDataFrame([(2,)], "n long"))


def test_small_graph_files_share_a_batch(spark, scratch):
    schema, landing = table_streams.GRAPH_LINES_SCHEMA, str(scratch / "small")
    for k in range(4):
        spark.createDataFrame([(k, "g.txt", k, f"7,{k}")], schema).coalesce(1).write.parquet(f"{landing}/part-{k}")
    table, checkpoint = str(scratch / "shared"), scratch / "shared-ckpt"
    for query in table_streams.start_adjacency_upsert(table_streams.line_stream(spark, f"{landing}/*", schema), table, str(checkpoint)):
        query.awaitTermination()
    assert [path.name for path in (checkpoint / "commits").iterdir() if path.name.isdigit()] == ["0"]
    assert [(r.vertex_id, r.adjacent) for r in table_streams.read_adjacency_table(spark, table).collect()] == [(7, [0, 1, 2, 3])]
