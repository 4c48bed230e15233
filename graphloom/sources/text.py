"""Text outputs and their readers, plus file-system checks on Hadoop paths.

Formats:

* counts: ``key<TAB>count`` per line (per-follower counts, histograms,
  cluster sizes; a NULL key is written as ``-1``);
* matrix cells: ``(i,j)<TAB>v`` per line (products and partial products).

Writers use Spark's default ``errorifexists`` mode, so an existing output folder
fails the job instead of being overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.sources.tables import materialize

# A count line: any key, a tab, then a decimal count; the key may hold any
# character but tab and line breaks, so (?s) lets "." match rare separators.
COUNT_LINE = r"(?s)^(.*)\t([0-9]+)\z"
# A matrix cell line: (i,j), a tab, then a value; spaces may follow the comma or the tab.
CELL_LINE = r"^\((-?[0-9]+), *(-?[0-9]+)\)\t *([^ \t]+)\z"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (local, HDFS or object-store) file system."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def fail_if_exists(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def write_counts(df: DataFrame, key: str, count: str, path: str) -> None:
    """Write ``key<TAB>count`` lines; a NULL key becomes ``-1``."""
    line = F.concat_ws("\t", F.coalesce(F.col(key).cast("string"), F.lit("-1")), F.col(count).cast("string"))
    df.select(line.alias("value")).write.text(path)


def parse_count_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``value`` text lines at the last tab into ``key, count``.

    Returns ``(counts, quarantine)``; a line without a tab or with a count that
    is not a positive decimal number fitting 64 bits is quarantined.
    """
    key = F.regexp_extract("value", COUNT_LINE, 1)
    count = F.regexp_extract("value", COUNT_LINE, 2).try_cast("long")
    ok = F.coalesce(F.col("value").rlike(COUNT_LINE) & (count > 0), F.lit(False))
    parsed = lines.select("value", key.alias("key"), count.alias("count"), ok.alias("ok"))
    good = parsed.where("ok").select("key", "count")
    bad = parsed.where(~F.col("ok")).select(F.col("value").alias("line"), F.lit("malformed_count").alias("reason"))
    return good, bad


def read_counts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``key<TAB>count`` text files: ``(counts, quarantine)``."""
    return parse_count_lines(spark.read.text(path))


def cell_lines(cells: DataFrame) -> DataFrame:
    """``(i,j)<TAB>v`` text for every cell, in column ``value``."""
    return cells.select(F.format_string("(%d,%d)\t%s", "i", "j", F.col("v").cast("string")).alias("value"))


def write_matrix_cells(cells: DataFrame, path: str, compression: str | None = None) -> None:
    """Write matrix cells as ``(i,j)<TAB>v`` lines, compressed if a codec such as ``gzip`` is named."""
    cell_lines(cells).write.text(path, compression=compression)


def parse_cell_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(i,j)<TAB>v`` lines in column ``value``: ``(cells, quarantine)``."""
    i = F.regexp_extract("value", CELL_LINE, 1).try_cast("long")
    j = F.regexp_extract("value", CELL_LINE, 2).try_cast("long")
    raw_v = F.regexp_extract("value", CELL_LINE, 3)
    v = raw_v.try_cast("double")
    ok = F.col("value").rlike(CELL_LINE) & i.isNotNull() & j.isNotNull() & (v.isNotNull() | (raw_v == "NaN"))
    parsed = lines.select("value", i.alias("i"), j.alias("j"), v.alias("v"), ok.alias("ok"))
    good = parsed.where("ok").select("i", "j", "v")
    bad = parsed.where(~F.col("ok")).select(F.col("value").alias("line"), F.lit("malformed_cell").alias("reason"))
    return good, bad


def read_matrix_cells(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``(i,j)<TAB>v`` text files: ``(cells, quarantine)``."""
    return parse_cell_lines(spark.read.text(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``line_id, file_name, line_no, line`` with 1-based line numbers.

    Files are read in parallel splits. Each split's lines are contiguous in its
    task, so a line's number is its offset in the split plus the lines of the
    file's earlier splits; only one row per split is ever aggregated to get
    those offsets. The numbered table is checkpointed so the ids stay fixed.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    raw = materialize(raw)
    splits = raw.groupBy("file_name", "block").agg(
        F.min("line_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block", "first_id", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    return raw.join(offsets, ["file_name", "block"]).select(
        "line_id",
        "file_name",
        (F.col("before") + F.col("line_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )
