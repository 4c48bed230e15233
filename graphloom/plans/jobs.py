"""End-to-end jobs from raw text lines to text outputs.

* following distribution: follower lines -> ``follower<TAB>n`` counts ->
  ``n<TAB>users`` histogram;
* follow adjacency: follower lines -> ``id,n1,n2,...`` lines, which the graph
  partition job can read;
* matrix product: matrix lines -> ``(i,j)<TAB>v`` cells of ``M x N``;
* graph partition: adjacency lines -> saved vertex state after loading and after
  every search round -> ``centroid<TAB>size`` lines (``-1`` for unreached).

The results are written in order: histograms by their key as text (10 before 2),
cells by row and column, sizes by centroid with the unreached first.

Every job quarantines bad lines as Parquet (line id, file, line number, reason)
next to its outputs and refuses to start when its output folder exists. The
follower and matrix jobs return their output read back from the written text;
the partition job returns the sizes of its saved final state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import matrix
from graphloom.operators.adjacency import empty_ids
from graphloom.operators.follows import sort_by_key
from graphloom.operators.partition import first_seeds, init_state
from graphloom.sources.lines import parse_follow_lines, parse_graph_lines, parse_matrix_lines, read_adjacency_file
from graphloom.sources.tables import read_table, scratch_path
from graphloom.sources.text import (
    fs_path,
    cell_lines,
    fail_if_exists,
    is_complete,
    parse_cell_lines,
    parse_count_lines,
    path_exists,
    read_counts,
    read_matrix_cells,
    write_counts,
    write_matrix_cells,
)

# ------------------------------------------------------------ following distribution


def write_following_counts(lines: DataFrame, out_dir: str) -> None:
    """First stage: per-follower counts as ``follower<TAB>n`` lines in ``out_dir/counts``,
    malformed lines as Parquet in ``out_dir/quarantine``."""
    follows, bad = parse_follow_lines(lines)
    bad.write.parquet(f"{out_dir}/quarantine")
    counts = follows.groupBy("follower_id").agg(F.count(F.lit(1)).alias("n_following"))
    write_counts(counts, "follower_id", "n_following", f"{out_dir}/counts")


def histogram_from_count_lines(count_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Second stage on ``follower<TAB>n`` text lines (column ``value``).

    Returns ``(histogram, quarantine)``; the histogram has ``n_following, n_users``.
    """
    counts, bad = parse_count_lines(count_lines)
    hist = counts.groupBy(F.col("count").alias("n_following")).agg(F.count(F.lit(1)).alias("n_users"))
    return hist, bad


def _read_histogram(spark: SparkSession, path: str) -> DataFrame:
    saved, _ = read_counts(spark, path)
    return saved.select(F.col("key").try_cast("long").alias("n_following"), F.col("count").alias("n_users"))


def rebuild_histogram(spark: SparkSession, counts_path: str, out_dir: str) -> DataFrame:
    """Rerun only the second stage: saved count lines -> histogram text in ``out_dir``.

    Malformed count lines go to ``out_dir/quarantine``; the histogram, read back
    from ``out_dir/histogram``, is returned.
    """
    fail_if_exists(spark, out_dir)
    hist, bad = histogram_from_count_lines(spark.read.text(counts_path))
    bad.write.parquet(f"{out_dir}/quarantine")
    write_counts(sort_by_key(hist, ["n_following"], as_text=True), "n_following", "n_users", f"{out_dir}/histogram")
    return _read_histogram(spark, f"{out_dir}/histogram")


def run_following_distribution(lines: DataFrame, out_dir: str) -> DataFrame:
    """Both stages: counts text, then histogram text; returns the histogram."""
    spark = lines.sparkSession
    fail_if_exists(spark, out_dir)
    write_following_counts(lines, out_dir)
    hist, _ = histogram_from_count_lines(spark.read.text(f"{out_dir}/counts"))
    write_counts(sort_by_key(hist, ["n_following"], as_text=True), "n_following", "n_users", f"{out_dir}/histogram")
    return _read_histogram(spark, f"{out_dir}/histogram")


def following_distribution_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Following distribution of the stored raw follower lines, written as text."""
    out_dir = out_dir or scratch_path(spark, "following-distribution")
    return run_following_distribution(read_table(spark, base_dir, "follow_lines"), out_dir)


# ------------------------------------------------------------------ follow adjacency


def run_follow_adjacency(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the follower graph as one ``account,follower,...`` line per account in ``out_dir/graph``.

    Followers are distinct and ascending, so lines that landed twice change nothing. Follows of which
    an id is no plain decimal number fitting 64 bits (``007`` and ``+7`` are none) go to ``out_dir/unusable``.
    """
    fail_if_exists(lines.sparkSession, out_dir)
    follows, bad = parse_follow_lines(lines)
    bad.write.parquet(f"{out_dir}/quarantine")
    ids = [F.when(F.col(c).rlike(r"^(0|[1-9][0-9]*)\z"), F.col(c).try_cast("long")) for c in ("user_id", "follower_id")]
    numbered = follows.select("*", ids[0].alias("vertex_id"), ids[1].alias("neighbor"))
    usable = F.col("vertex_id").isNotNull() & F.col("neighbor").isNotNull()
    numbered.where(~usable).select(follows.columns).write.parquet(f"{out_dir}/unusable")
    links = numbered.where(usable).select("vertex_id", "neighbor").distinct()
    adjacency = links.groupBy("vertex_id").agg(F.sort_array(F.collect_list("neighbor")).alias("adjacent"))
    line = F.concat_ws(",", F.col("vertex_id").cast("string"), F.col("adjacent").cast("array<string>"))
    adjacency.select(line.alias("value")).write.text(f"{out_dir}/graph")
    written, _ = read_adjacency_file(lines.sparkSession, f"{out_dir}/graph")
    return written.select("vertex_id", "adjacent")


def follow_adjacency_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The follower graph of the stored raw follower lines, written as adjacency text."""
    return run_follow_adjacency(read_table(spark, base_dir, "follow_lines"), out_dir or scratch_path(spark, "adjacency"))


# ------------------------------------------------------------------- matrix product


def matrix_operands(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse matrix lines into M entries, N entries and quarantined lines."""
    entries, bad = parse_matrix_lines(lines)
    entries = entries.withColumnRenamed("line_id", "entry_id")
    m = entries.where(F.col("matrix") == "M").drop("matrix")
    n = entries.where(F.col("matrix") == "N").drop("matrix")
    return m, n, bad


def write_partial_products(lines: DataFrame, path: str) -> None:
    """First stage of the two-stage product: one ``(i,j)<TAB>p`` line per pair of entries."""
    m, n, _ = matrix_operands(lines)
    cell_lines(matrix.partial_products(m, n)).write.text(path)


def sum_partial_products(spark: SparkSession, partials_path: str, out_dir: str) -> DataFrame:
    """Second stage: sum saved ``(i,j)<TAB>p`` lines per cell into ``out_dir/product``."""
    fail_if_exists(spark, out_dir)
    partials, bad = parse_cell_lines(spark.read.text(partials_path))
    bad.write.parquet(f"{out_dir}/quarantine")
    cells = partials.groupBy("i", "j").agg(F.sum("v").alias("v"))
    write_matrix_cells(sort_by_key(cells, ["i", "j"]), f"{out_dir}/product")
    return read_matrix_cells(spark, f"{out_dir}/product")[0]


def run_matrix_product(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse M and N lines, multiply, and write ``(i,j)<TAB>v`` lines; returns the cells."""
    spark = lines.sparkSession
    fail_if_exists(spark, out_dir)
    m, n, bad = matrix_operands(lines)
    bad.write.parquet(f"{out_dir}/quarantine")
    write_matrix_cells(sort_by_key(matrix.multiply(m, n), ["i", "j"]), f"{out_dir}/product")
    return read_matrix_cells(spark, f"{out_dir}/product")[0]


def matrix_product_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product of the stored raw matrix lines, written as text."""
    out_dir = out_dir or scratch_path(spark, "matrix-product")
    return run_matrix_product(read_table(spark, base_dir, "matrix_lines"), out_dir)


# ------------------------------------------------------------------ graph partition

STATE_COLUMNS = ["vertex_id", "adjacent", "centroid", "depth"]


def neighbor_offers(state: DataFrame, depth: int) -> DataFrame:
    """Offers of one round: every vertex first reached at ``depth - 1`` proposes its
    centroid to each out-neighbour; per target the smallest proposal is kept."""
    return (
        state.where(F.col("depth") == depth - 1)
        .select("centroid", F.explode("adjacent").alias("vertex_id"))
        .groupBy("vertex_id")
        .agg(F.min("centroid").alias("offer"))
    )


def search_round(state: DataFrame, depth: int) -> DataFrame:
    """One synchronous round over a saved state.

    An unassigned vertex takes the smallest offer at ``depth``; assigned
    vertices keep their centroid. Ids reached for the first time join the state
    with no neighbours.
    """
    # The offers are one row per newly reached target; hashing them avoids
    # sorting the whole state, neighbour lists included, every round.
    joined = state.join(neighbor_offers(state, depth).hint("shuffle_hash"), "vertex_id", "full")
    assigned = F.col("centroid").isNotNull()
    return joined.select(
        "vertex_id",
        F.coalesce("adjacent", empty_ids()).alias("adjacent"),
        F.when(assigned, F.col("centroid")).otherwise(F.col("offer")).alias("centroid"),
        F.when(assigned, F.col("depth"))
        .when(F.col("offer").isNotNull(), F.lit(depth))
        .cast("int")
        .alias("depth"),
    )


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, p = fs_path(spark, path)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def _round_attempts(spark: SparkSession, state_dir: str, r: int) -> list[str]:
    prefix = f"round-{r:03d}-"
    return [d for d in _list_dirs(spark, state_dir) if d.rsplit("/", 1)[-1].startswith(prefix)]


def saved_round(spark: SparkSession, state_dir: str, r: int) -> str | None:
    """Path of a committed save of round ``r``; a partly written save does not count."""
    for attempt in _round_attempts(spark, state_dir, r):
        if is_complete(spark, attempt):
            return attempt
    return None


def last_saved_round(spark: SparkSession, state_dir: str, max_depth: int) -> int | None:
    """The last round r such that rounds 0..r all have committed saves."""
    last = None
    for r in range(max_depth + 1):
        if saved_round(spark, state_dir, r) is None:
            break
        last = r
    return last


def _save_round(state: DataFrame, state_dir: str, r: int) -> DataFrame:
    # Every attempt writes a fresh folder, so a save interrupted by a crash is
    # simply ignored on restart and never has to be deleted.
    path = f"{state_dir}/round-{r:03d}-{uuid.uuid4().hex}"
    state.select(*STATE_COLUMNS).write.parquet(path)
    return state.sparkSession.read.parquet(path)


def size_lines(sizes: DataFrame) -> DataFrame:
    """Cluster sizes in the order of the text output: by centroid, with the unreached vertices as -1.

    A seed -1 comes after the unreached ones, which then have a line even if there are none.
    """
    none = sizes.where("centroid = -1").select(F.lit(None).cast("long").alias("centroid"), F.lit(0).cast("long").alias("n_vertices"))
    lines = sizes.unionByName(none).groupBy("centroid").agg(F.sum("n_vertices").alias("n_vertices"))
    return lines.orderBy(F.coalesce("centroid", F.lit(-1)), F.col("centroid").asc_nulls_first())


def run_graph_partition(
    lines: DataFrame,
    out_dir: str,
    k: int = 10,
    max_depth: int = 8,
    resume: bool = False,
    on_round: Callable[[int], None] | None = None,
) -> DataFrame:
    """Partition the graph in ``lines`` around its first ``k`` vertices.

    Saves the vertex state after loading (round 0) and after each round under
    ``out_dir/state``, then writes ``centroid<TAB>size`` lines to
    ``out_dir/sizes``. With ``resume`` a stopped run continues from its last
    committed round and gives the same result; ``on_round`` is called after
    each round is saved.
    """
    spark = lines.sparkSession
    state_dir = f"{out_dir}/state"
    start = None
    if resume:
        start = last_saved_round(spark, state_dir, max_depth)
    else:
        fail_if_exists(spark, out_dir)
    if start is None:
        valid, bad = parse_graph_lines(lines)
        quarantine = f"{out_dir}/quarantine"
        if not is_complete(spark, quarantine):
            bad.write.parquet(quarantine if not path_exists(spark, quarantine) else f"{quarantine}-{uuid.uuid4().hex}")
        state = _save_round(init_state(valid, first_seeds(valid, k)), state_dir, 0)
        if on_round:
            on_round(0)
        start = 0
    else:
        state = spark.read.parquet(saved_round(spark, state_dir, start))
    for r in range(start + 1, max_depth + 1):
        state = _save_round(search_round(state, r), state_dir, r)
        if on_round:
            on_round(r)
    sizes = state.groupBy("centroid").agg(F.count(F.lit(1)).alias("n_vertices"))
    sizes_path = f"{out_dir}/sizes"
    if path_exists(spark, sizes_path) and not is_complete(spark, sizes_path):
        sizes_path = f"{out_dir}/sizes-{uuid.uuid4().hex}"
    if not path_exists(spark, sizes_path):
        write_counts(size_lines(sizes), "centroid", "n_vertices", sizes_path)
    # The sizes come from the saved final state: in the text a seed whose id is
    # -1 could not be told apart from the unreached group.
    return sizes


def graph_partition_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster sizes of the stored raw graph lines, with saved rounds and text output."""
    out_dir = out_dir or scratch_path(spark, "graph-partition")
    return run_graph_partition(read_table(spark, base_dir, "graph_lines"), out_dir)
