"""Loading raw lines: parsing, validation reports, de-duplication and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.text import seconds_between, utc_date
from graphloom.operators.adjacency import empty_ids, merged_lines
from graphloom.sources.lines import (
    classify_follow_lines,
    first_deliveries,
    follow_lines_report,
    graph_lines_report,
    matrix_lines_report,
    parse_follow_lines,
    parse_graph_lines,
    parse_matrix_lines,
)
from graphloom.sources.tables import read_table, scratch_path
from graphloom.sources.text import fail_if_exists

# ------------------------------------------------------------------------- parsing


def read_follows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed follow row per follower token of every valid landed line."""
    follows, _ = parse_follow_lines(read_table(spark, base_dir, "follow_lines"))
    return follows


def follow_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The malformed landed follower lines with their reason."""
    _, bad = parse_follow_lines(read_table(spark, base_dir, "follow_lines"))
    return bad


def matrix_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invalid matrix lines with their reason."""
    _, bad = parse_matrix_lines(read_table(spark, base_dir, "matrix_lines"))
    return bad


def graph_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invalid graph lines with their reason."""
    _, bad = parse_graph_lines(read_table(spark, base_dir, "graph_lines"))
    return bad


def read_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed entries of M and N from the raw matrix lines."""
    entries, _ = parse_matrix_lines(read_table(spark, base_dir, "matrix_lines"))
    return entries


def read_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per vertex of the raw graph lines, its lines merged in line order."""
    valid, _ = parse_graph_lines(read_table(spark, base_dir, "graph_lines"))
    return merged_lines(valid)


def follow_lines_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and malformed follower lines per landed file."""
    return follow_lines_report(read_table(spark, base_dir, "follow_lines"))


def matrix_lines_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and invalid matrix lines per file."""
    return matrix_lines_report(read_table(spark, base_dir, "matrix_lines"))


def graph_lines_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and invalid graph lines per file."""
    return graph_lines_report(read_table(spark, base_dir, "graph_lines"))


# ------------------------------------------------------------------------ lateness


def lateness_by_landing_day(lines: DataFrame) -> DataFrame:
    """Per UTC landing day: lines, lines without event time, lines more than a day
    late, and the largest delay in whole seconds."""
    delay = seconds_between("event_at", "landed_at")
    micros = F.timestamp_diff("MICROSECOND", F.col("event_at"), F.col("landed_at"))
    return lines.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("event_at").isNull(), 1)).alias("n_no_event"),
        F.count(F.when(micros > 86_400_000_000, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def late_follow_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late follower lines land compared with their follow time."""
    return lateness_by_landing_day(read_table(spark, base_dir, "follow_lines"))


# ---------------------------------------------------------------------- de-duplication


def one_row_per_line(edges: DataFrame) -> DataFrame:
    """Keep, per (src_file, line_no), the delivery with the smallest edge_id."""
    cols = [c for c in edges.columns if c != "edge_id"]
    best = edges.groupBy("src_file", "line_no").agg(F.min(F.struct("edge_id", *cols)).alias("row"))
    return best.select(*[F.col(f"row.{c}").alias(c) for c in edges.columns])


def dedupe_follow_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The follower table with re-delivered lines removed."""
    return one_row_per_line(read_table(spark, base_dir, "follow_edges"))


# --------------------------------------------------------------------------- merges

EDGE_COLUMNS = ["src_file", "line_no", "user_id", "follower_id", "followed_at"]


def landed_edges(lines: DataFrame) -> DataFrame:
    """First deliveries of valid landed lines in the shape of the follower table."""
    classified = classify_follow_lines(first_deliveries(lines))
    clean = F.regexp_replace("line", r"\r\z", "")
    fields = F.split(clean, ",", 3)
    return classified.where(F.col("status") == "valid").select(
        F.col("file_name").alias("src_file"),
        "line_no",
        F.get(fields, 0).alias("user_id"),
        F.get(fields, 1).alias("follower_id"),
        F.col("event_at").alias("followed_at"),
    )


def merge_follow_lines(target: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert landed lines into a follower table keyed by (src_file, line_no).

    The target is first reduced to one row per key (smallest ``edge_id`` when it
    has one); a landed line replaces the row with its key, other lines are
    inserted. Merging the same lines again gives the same table.
    """
    if "edge_id" in target.columns:
        target = one_row_per_line(target)
    old = target.select(*EDGE_COLUMNS)
    new = landed_edges(lines).withColumn("_new", F.lit(True))
    joined = old.alias("o").join(new.alias("n"), ["src_file", "line_no"], "full")
    fresh = F.col("n._new").isNotNull()
    return joined.select(
        "src_file",
        "line_no",
        *[F.when(fresh, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in EDGE_COLUMNS[2:]],
    )


def merge_follow_lines_into_edges(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the stored landed lines into the stored follower table and write it."""
    out_path = out_path or scratch_path(spark, "merged-follow-edges")
    merged = merge_follow_lines(read_table(spark, base_dir, "follow_edges"), read_table(spark, base_dir, "follow_lines"))
    merged.write.parquet(out_path)
    return spark.read.parquet(out_path)


def merge_adjacency(store: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append the valid lines of raw graph ``lines`` after the stored rows.

    ``store`` has ``vertex_id, adjacent`` and optionally ``src_file, line_no``;
    its rows come first in that order, then the new valid lines in file and line
    order. Returns ``(one row per vertex, quarantined lines)``.
    """
    valid, bad = parse_graph_lines(lines)
    place_file = F.col("src_file") if "src_file" in store.columns else F.lit("")
    place_line = F.col("line_no") if "line_no" in store.columns else F.lit(0).cast("long")
    stored = store.select(
        "vertex_id",
        F.struct(F.lit(0).alias("batch"), place_file.alias("file"), place_line.alias("line")).alias("place"),
        F.coalesce("adjacent", empty_ids()).alias("ids"),
    )
    landed = valid.select(
        "vertex_id",
        F.struct(F.lit(1).alias("batch"), F.col("src_file").alias("file"), F.col("line_no").alias("line")).alias("place"),
        F.col("adjacent").alias("ids"),
    )
    merged = (
        stored.unionByName(landed)
        .groupBy("vertex_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("lines"))
        .select("vertex_id", F.flatten(F.transform("lines", lambda x: x["ids"])).alias("adjacent"))
    )
    return merged, bad


def adjacency_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the stored raw graph lines into the stored adjacency table and write it."""
    out_dir = out_dir or scratch_path(spark, "adjacency-upsert")
    fail_if_exists(spark, out_dir)
    merged, bad = merge_adjacency(read_table(spark, base_dir, "adjacency"), read_table(spark, base_dir, "graph_lines"))
    bad.write.parquet(f"{out_dir}/quarantine")
    merged.write.parquet(f"{out_dir}/adjacency")
    return spark.read.parquet(f"{out_dir}/adjacency")
