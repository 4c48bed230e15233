"""Parsers for raw text lines, each splitting valid lines from quarantined ones.

A lines table has ``line_id, file_name, line_no, line`` (extra columns pass
through where noted). Parsing is pure column expressions, so it runs inside
the scan's whole-stage code generation; quarantine rows keep the line's id,
place and a reason, and nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.text import (
    drop_trailing_cr,
    is_blank,
    is_decimal_text,
    is_integer_text,
    strip_blanks,
    to_long,
    tokens,
)
from graphloom.sources.text import read_text_lines

# ---------------------------------------------------------------- follower lines


def classify_follow_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (``valid``, ``blank``, ``no_comma``, ``no_follower``),
    ``user_id`` (first field trimmed of spaces and tabs) and ``follower_field``."""
    clean = drop_trailing_cr("line")
    comma = F.instr(clean, ",")
    status = (
        F.when(comma == 0, F.when(is_blank(clean), F.lit("blank")).otherwise(F.lit("no_comma")))
        .when(comma == F.length(clean), F.lit("no_follower"))
        .otherwise(F.lit("valid"))
    )
    fields = F.split(clean, ",", 3)
    return lines.select(
        "*",
        status.alias("status"),
        strip_blanks(F.get(fields, 0)).alias("user_id"),
        F.when(comma > 0, F.get(fields, 1)).alias("follower_field"),
    )


def parse_follow_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Follower lines to one row per follower token, plus the quarantined lines.

    Returns ``(follows, quarantine)``. ``follows`` has ``line_id, file_name,
    line_no, user_id, follower_id, pos`` and then any ``keep`` columns; ``pos``
    is the token's 1-based place in its field.
    """
    keep = keep or []
    classified = classify_follow_lines(lines)
    valid = classified.where(F.col("status") == "valid")
    follows = valid.select(
        "line_id",
        "file_name",
        "line_no",
        "user_id",
        F.posexplode(tokens("follower_field")).alias("pos", "follower_id"),
        *keep,
    ).select(
        "line_id", "file_name", "line_no", "user_id", "follower_id", (F.col("pos") + 1).cast("int").alias("pos"), *keep
    )
    quarantine = classified.where(F.col("status") != "valid").select(
        "line_id", "file_name", "line_no", F.col("status").alias("reason")
    )
    return follows, quarantine


def follow_lines_report(lines: DataFrame) -> DataFrame:
    """Lines and follow tokens per (file, status)."""
    classified = classify_follow_lines(lines)
    n_tokens = F.when(F.col("status") == "valid", F.size(tokens("follower_field"))).otherwise(F.lit(0))
    return classified.groupBy("file_name", "status").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(n_tokens).cast("long").alias("n_follows")
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Drop re-delivered copies: keep, per (file_name, line_no), the earliest landed row.

    Earliest means smallest ``landed_at``, then smallest ``line_id``. The whole
    row rides in the minimum, so this is one grouped aggregation (one shuffle).
    """
    keys = ["file_name", "line_no"]
    order = ["landed_at", "line_id"]
    rest = [c for c in lines.columns if c not in keys + order]
    best = lines.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("first"))
    return best.select(*[F.col(c) if c in keys else F.col(f"first.{c}").alias(c) for c in lines.columns])


# ------------------------------------------------------------------ matrix lines


def _matrix_of(file_name: Column) -> Column:
    return F.when(file_name.contains("/M-"), F.lit("M")).when(file_name.contains("/N-"), F.lit("N"))


def classify_matrix_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (``valid``, ``blank``, ``too_few_fields``, ``bad_index``,
    ``bad_value``), ``matrix`` and the parsed ``i, j, v``.

    The operand comes from a ``matrix`` column when the lines carry one, else
    from a ``/M-`` or ``/N-`` in the file name.
    """
    clean = drop_trailing_cr("line")
    fields = F.split(clean, ",")
    staged = lines.select(
        "*",
        is_blank(clean).alias("_blank"),
        F.size(fields).alias("_n"),
        strip_blanks(F.get(fields, 0)).alias("_f0"),
        strip_blanks(F.get(fields, 1)).alias("_f1"),
        strip_blanks(F.get(fields, 2)).alias("_f2"),
    )
    parsed = staged.select(
        "*",
        F.when(is_integer_text("_f0"), to_long("_f0")).alias("i"),
        F.when(is_integer_text("_f1"), to_long("_f1")).alias("j"),
        is_decimal_text("_f2").alias("_number"),
    )
    status = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_n") < 3, F.lit("too_few_fields"))
        .when(F.col("i").isNull() | F.col("j").isNull(), F.lit("bad_index"))
        .when(~F.col("_number"), F.lit("bad_value"))
        .otherwise(F.lit("valid"))
    )
    operand = F.col("matrix") if "matrix" in lines.columns else _matrix_of(F.col("file_name"))
    return parsed.select(
        *[c for c in lines.columns if c != "matrix"],
        status.alias("status"),
        operand.alias("matrix"),
        "i",
        "j",
        F.when(F.col("_number"), F.col("_f2").try_cast("double")).alias("v"),
    )


def parse_matrix_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matrix lines to entries ``line_id, matrix, i, j, v`` plus quarantined lines.

    Lines of a file that names neither matrix are quarantined as ``unknown_matrix``.
    """
    classified = classify_matrix_lines(lines)
    ok = (F.col("status") == "valid") & F.col("matrix").isNotNull()
    entries = classified.where(ok).select("line_id", "matrix", "i", "j", "v")
    reason = F.when(F.col("status") != "valid", F.col("status")).otherwise(F.lit("unknown_matrix"))
    quarantine = classified.where(~ok).select("line_id", "file_name", "line_no", reason.alias("reason"))
    return entries, quarantine


def matrix_lines_report(lines: DataFrame) -> DataFrame:
    """Lines per (file, status)."""
    return classify_matrix_lines(lines).groupBy("file_name", "status").agg(F.count(F.lit(1)).alias("n_lines"))


# ------------------------------------------------------------------- graph lines


def classify_graph_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (``valid``, ``blank``, ``bad_token``, ``overflow``), the parsed
    ``vertex_id`` and ``neighbors``."""
    clean = drop_trailing_cr("line")
    raw = F.split(clean, ",", -1)
    fields = F.when(F.try_element_at(raw, F.lit(-1)) == "", F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)
    trimmed = F.transform(fields, strip_blanks)
    numbers = F.transform(trimmed, lambda x: F.when(is_integer_text(x), to_long(x)))
    status = (
        F.when(is_blank(clean), F.lit("blank"))
        .when(F.exists(trimmed, lambda x: ~is_integer_text(x)), F.lit("bad_token"))
        .when(F.exists(numbers, lambda x: x.isNull()), F.lit("overflow"))
        .otherwise(F.lit("valid"))
    )
    return lines.select("*", status.alias("_status"), numbers.alias("_numbers")).select(
        *lines.columns,
        F.col("_status").alias("status"),
        F.when(F.col("_status") == "valid", F.get("_numbers", 0)).alias("vertex_id"),
        F.when(F.col("_status") == "valid", F.slice("_numbers", 2, F.size("_numbers"))).alias("neighbors"),
    )


def parse_graph_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Graph lines to valid vertex lines plus quarantined lines.

    The valid table has ``line_id, vertex_id, adjacent, src_file, line_no``, the
    shape of a stored adjacency table, so every graph operator accepts it.
    """
    classified = classify_graph_lines(lines)
    valid = classified.where(F.col("status") == "valid").select(
        "line_id",
        "vertex_id",
        F.col("neighbors").alias("adjacent"),
        F.col("file_name").alias("src_file"),
        "line_no",
    )
    quarantine = classified.where(F.col("status") != "valid").select(
        "line_id", "file_name", "line_no", F.col("status").alias("reason")
    )
    return valid, quarantine


def graph_lines_report(lines: DataFrame) -> DataFrame:
    """Lines and edges per (file, status); edges count only on valid lines."""
    classified = classify_graph_lines(lines)
    n_edges = F.when(F.col("status") == "valid", F.size("neighbors")).otherwise(F.lit(0))
    return classified.groupBy("file_name", "status").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(n_edges).cast("long").alias("n_edges")
    )


# ------------------------------------------------------------------ text files


def read_follow_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Follower text files (``user,follower`` lines) to ``(follows, quarantine)``."""
    return parse_follow_lines(read_text_lines(spark, path))


def read_matrix_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Matrix text files (``row,col,value`` lines) to ``(entries, quarantine)``.

    A file belongs to M or N by a ``/M-`` or ``/N-`` in its path.
    """
    return parse_matrix_lines(read_text_lines(spark, path))


def read_adjacency_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Adjacency text files (``id,n1,n2,...`` lines) to ``(vertex lines, quarantine)``."""
    return parse_graph_lines(read_text_lines(spark, path))
