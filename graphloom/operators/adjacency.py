"""Directed graphs held as adjacency lines: ``vertex_id, adjacent, src_file, line_no``.

Each row is one line of a graph file: a vertex and its out-neighbours in line
order, repeats and self-loops kept. A vertex may have several lines; they add up,
in line order (``src_file`` as text, then ``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.follows import count_histogram
from graphloom.operators.joins import PART, row_join


def empty_ids():
    """An empty ``array<bigint>`` literal."""
    return F.array().cast("array<bigint>")


def edge_occurrences(adj: DataFrame) -> DataFrame:
    """One row per listed neighbour: ``src, dst``; repeats and self-loops kept."""
    return adj.select(F.col("vertex_id").alias("src"), F.explode("adjacent").alias("dst"))


def arcs(adj: DataFrame) -> DataFrame:
    """Distinct directed edges ``src, dst`` (self-loops kept)."""
    return edge_occurrences(adj).distinct()


def listed_vertices(adj: DataFrame) -> DataFrame:
    """Every id that starts a line: column ``vertex_id``."""
    return adj.select("vertex_id").distinct()


def edge_list(adj: DataFrame) -> DataFrame:
    """Distinct edges with ``n_listed``, the times each is listed."""
    return edge_occurrences(adj).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_listed"))


def out_degrees(adj: DataFrame) -> DataFrame:
    """Out-degree of every listed vertex over all its lines; 0 for lone vertices."""
    size = F.size(F.coalesce("adjacent", empty_ids()))
    return adj.groupBy("vertex_id").agg(F.sum(size).cast("long").alias("out_degree"))


def out_degree_histogram(adj: DataFrame) -> DataFrame:
    """Number of listed vertices per out-degree, 0 included."""
    return count_histogram(out_degrees(adj), "out_degree", "n_vertices")


def _in_counts(adj: DataFrame) -> DataFrame:
    return (
        edge_occurrences(adj)
        .groupBy(F.col("dst").alias("vertex_id"))
        .agg(F.count(F.lit(1)).alias("n_in"), F.countDistinct("src").alias("n_sources"))
    )


def in_degree_counts(adj: DataFrame) -> DataFrame:
    """Per linked id: incoming edges, distinct sources, and whether it starts a line."""
    listed = listed_vertices(adj).withColumn("listed", F.lit(True))
    return (
        _in_counts(adj)
        .join(listed, "vertex_id", "left")
        .select("vertex_id", "n_in", "n_sources", F.coalesce("listed", F.lit(False)).alias("listed"))
    )


def dangling_neighbors(adj: DataFrame) -> DataFrame:
    """Ids that are linked to but never start a line."""
    return _in_counts(adj).join(listed_vertices(adj), "vertex_id", "left_anti")


def reverse_adjacency(adj: DataFrame) -> DataFrame:
    """For every linked id, the ascending distinct ids that link to it."""
    pairs = edge_occurrences(adj).select(F.col("dst").alias("vertex_id"), "src").distinct()
    return pairs.groupBy("vertex_id").agg(F.sort_array(F.collect_list("src")).alias("sources"))


def merged_lines(adj: DataFrame) -> DataFrame:
    """One row per vertex: its lines concatenated in line order, and its first line.

    Columns ``vertex_id, adjacent, first_file, first_line``.
    """
    lines = adj.groupBy("vertex_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("src_file", "line_no", F.coalesce("adjacent", empty_ids()).alias("ids"))
            )
        ).alias("lines")
    )
    return lines.select(
        "vertex_id",
        F.flatten(F.transform("lines", lambda x: x["ids"])).alias("adjacent"),
        F.get("lines", 0)["src_file"].alias("first_file"),
        F.get("lines", 0)["line_no"].alias("first_line"),
    )


def two_hop_counts(adj: DataFrame) -> DataFrame:
    """``A x A`` for A(u, w) = times w is listed on u's lines: two-edge path counts.

    Repeats and self-loops count with their multiplicity; the edge counts are
    aggregated first so the join fans out over distinct edges only.
    """
    a = edge_list(adj)
    first = a.select("src", F.col("dst").alias("mid"), F.col("n_listed").alias("n1"))
    second = a.select(F.col("src").alias("mid"), "dst", F.col("n_listed").alias("n2"))
    return (
        row_join(first, second, "mid", "src")
        .groupBy(PART, "src", "dst")
        .agg(F.sum(F.col("n1") * F.col("n2")).cast("long").alias("n_paths"))
        .drop(PART)
    )
