"""Streaming upserts of the adjacency table and of the canonical matrices.

* adjacency: the query's state keeps the valid lines of every vertex. A vertex
  that a micro-batch touches is written anew with its neighbours in line order
  (file_name, then line_no), whatever order the lines arrived in;
* matrices: the state keeps, per (matrix, i, j), the sum and number of valid
  entries; every micro-batch writes the cells it changed.

No batch reads what earlier batches wrote. Invalid lines go to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.sources.lines import parse_graph_lines, parse_matrix_lines
from graphloom.streaming.batches import ChangeTable, landed_files

GRAPH_LINES_SCHEMA = "line_id long, file_name string, line_no long, line string"
MATRIX_LINES_SCHEMA = "line_id long, file_name string, line_no long, line string"
QUARANTINE_SCHEMA = "line_id long, file_name string, line_no long, reason string"


def line_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing text-line files (Parquet) as a stream, oldest files first; see `landed_files` for the size of a batch."""
    return landed_files(spark, landing_dir, schema, files_per_batch)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _quarantine(table_dir: str) -> ChangeTable:
    return ChangeTable(f"{table_dir.rstrip('/')}/quarantine", QUARANTINE_SCHEMA, lambda rows: rows)


def _start_quarantine(bad: DataFrame, table_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _start(bad.writeStream.foreachBatch(_quarantine(table_dir).write), f"{checkpoint.rstrip('/')}-quarantine", available_now)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The invalid lines with their reason."""
    return _quarantine(table_dir).read(spark)


def _vertices(table_dir: str) -> ChangeTable:
    # A vertex only gains lines, so its latest row has the most.
    return ChangeTable(
        f"{table_dir.rstrip('/')}/vertices",
        "vertex_id long, adjacent array<bigint>, n_lines long",
        lambda rows: rows.groupBy("vertex_id").agg(
            F.max_by("adjacent", "n_lines").alias("adjacent"), F.max("n_lines").alias("n_lines")
        ),
    )


def start_adjacency_upsert(
    stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain one row per vertex from arriving raw graph lines. The second query sets invalid lines apart."""
    valid, bad = parse_graph_lines(stream)
    line = F.struct("src_file", "line_no", "line_id", "adjacent")
    vertices = valid.groupBy("vertex_id").agg(F.sort_array(F.collect_list(line)).alias("lines")).select(
        "vertex_id",
        F.flatten("lines.adjacent").alias("adjacent"),
        F.size("lines").cast("long").alias("n_lines"),
    )
    main = _start(
        vertices.writeStream.outputMode("update").foreachBatch(_vertices(table_dir).write), checkpoint, available_now
    )
    return main, _start_quarantine(bad, table_dir, checkpoint, available_now)


def read_adjacency_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of every vertex."""
    return _vertices(table_dir).read(spark).drop("n_lines")


def _cells(table_dir: str) -> ChangeTable:
    # The entry count only grows, so the latest row of a cell has the largest.
    return ChangeTable(
        f"{table_dir.rstrip('/')}/cells",
        "matrix string, i long, j long, v double, n_entries long",
        lambda rows: rows.groupBy("matrix", "i", "j").agg(
            F.max_by("v", "n_entries").alias("v"), F.max("n_entries").alias("n_entries")
        ),
    )


def start_matrix_accumulate(
    stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain canonical cells of M and N from arriving matrix lines. The second query sets invalid lines apart."""
    entries, bad = parse_matrix_lines(stream)
    cells = entries.groupBy("matrix", "i", "j").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n_entries"))
    main = _start(cells.writeStream.outputMode("update").foreachBatch(_cells(table_dir).write), checkpoint, available_now)
    return main, _start_quarantine(bad, table_dir, checkpoint, available_now)


def read_matrix_cells_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current canonical cells."""
    return _cells(table_dir).read(spark)
