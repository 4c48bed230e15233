"""Sparse matrices held as coordinate entries ``(i, j, v)``.

Entries are a bag: repeated coordinates add up. Every product is an equi-join
on the shared index followed by a grouped sum. All products of one row are made
and summed in one task, so they are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.follows import ranked_top
from graphloom.operators.joins import PART, SavedEdges, part_of, row_join, row_parts, spread_join
from graphloom.sources.tables import materialize, materialize_by


def stored_entries(table: DataFrame, name: str) -> DataFrame:
    """Entries of matrix ``name`` (``M`` or ``N``) with a value: ``entry_id, i, j, v``."""
    return table.where((F.col("matrix") == name) & F.col("v").isNotNull()).select("entry_id", "i", "j", "v")


def canonical(entries: DataFrame) -> DataFrame:
    """One cell per ``(i, j)`` holding the sum of its entries; zero sums stay."""
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n_entries"))


def sum_cells(table: DataFrame) -> DataFrame:
    """Canonical form of every stored matrix: ``matrix, i, j, v, n_entries``."""
    return (
        table.where(F.col("v").isNotNull() & F.col("matrix").isin("M", "N"))
        .groupBy("matrix", "i", "j")
        .agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n_entries"))
    )


def partial_products(m: DataFrame, n: DataFrame) -> DataFrame:
    """Every product of an M entry and an N entry meeting on M's column = N's row."""
    left = m.select(F.col("entry_id").alias("m_entry_id"), "i", F.col("j").alias("k"), F.col("v").alias("a"))
    right = n.select(F.col("entry_id").alias("n_entry_id"), F.col("i").alias("k"), "j", F.col("v").alias("b"))
    return spread_join(left, right, "k").select(
        "m_entry_id", "n_entry_id", "i", "j", (F.col("a") * F.col("b")).alias("v")
    )


def multiply(m: DataFrame, n: DataFrame) -> DataFrame:
    """Sparse product ``C = M x N`` of two entry bags: ``i, j, v``.

    A cell is present when some pair of entries meets on the shared index, even
    if its sum is zero; NaN in any pair makes the cell NaN. Repeated entries are
    multiplied one by one, which gives the same sums as adding them up first.
    """
    left = m.withColumnsRenamed({"j": "k", "v": "a"})
    right = n.withColumnsRenamed({"i": "k", "v": "b"})
    products = row_join(left, right, "k", "i").groupBy(PART, "i", "j")
    return products.agg(F.sum(F.col("a") * F.col("b")).alias("v")).drop(PART)


def updated_product(cells: DataFrame, m: DataFrame, n: DataFrame, new_m: DataFrame, new_n: DataFrame) -> DataFrame:
    """Add the products of further entries to ``cells``, the product ``M x N``: ``i, j, v``.

    Only products with a new entry are made: new M by all of N, and old M by new N. They are summed where
    they are made, and the saved cells come to them by row, so new sums are never shuffled.
    """

    def keyed(entries: DataFrame, inner: str, with_new_m: bool) -> DataFrame:
        return entries.withColumn(inner, F.struct(F.col(inner).alias("k"), F.lit(with_new_m).alias("with_new_m")))

    left = keyed(new_m, "j", True).unionByName(keyed(m, "j", False)).withColumnsRenamed({"j": "k", "v": "a"})
    right = keyed(n.unionByName(new_n), "i", True).unionByName(keyed(new_n, "i", False))
    right = right.withColumnsRenamed({"i": "k", "v": "b"})
    parts = row_parts(left, right, "k", cells.count())
    products = row_join(left, right, "k", "i", parts).groupBy(PART, "i", "j")
    added = products.agg(F.sum(F.col("a") * F.col("b")).alias("added"))
    saved = cells.select(part_of("i", parts), "i", "j", "v").repartitionById(parts, F.col(PART))
    both = saved.join(added, [PART, "i", "j"], "full")
    return both.select("i", "j", F.coalesce(F.col("v") + F.col("added"), "v", "added").alias("v"))


def transpose(entries: DataFrame) -> DataFrame:
    """Canonical form of the transpose: cell ``(r, c)`` becomes ``(c, r)``."""
    return canonical(entries).select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def add(m: DataFrame, n: DataFrame) -> DataFrame:
    """Cell-wise sum of two entry bags, as if they had the same shape."""
    both = m.select("i", "j", "v").unionByName(n.select("i", "j", "v"))
    return both.groupBy("i", "j").agg(F.sum("v").alias("v"))


def margins(table: DataFrame) -> DataFrame:
    """Row and column sums of every stored matrix in one pass over the entries."""
    keyed = table.where(F.col("v").isNotNull() & F.col("matrix").isin("M", "N")).select(
        "matrix",
        "v",
        F.explode(
            F.array(
                F.struct(F.lit("row").alias("axis"), F.col("i").alias("index")),
                F.struct(F.lit("col").alias("axis"), F.col("j").alias("index")),
            )
        ).alias("key"),
    )
    return keyed.groupBy("matrix", F.col("key.axis").alias("axis"), F.col("key.index").alias("index")).agg(
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("n_entries")
    )


def product_row_sums(m: DataFrame, n: DataFrame) -> DataFrame:
    """Row sums of ``M x N`` computed as M times the row sums of N, with no fan-out."""
    n_rows = n.groupBy(F.col("i").alias("k")).agg(F.sum("v").alias("s"))
    left = canonical(m).select("i", F.col("j").alias("k"), F.col("v").alias("a"))
    return left.join(n_rows, "k").groupBy("i").agg(F.sum(F.col("a") * F.col("s")).alias("total"))


def gram(m: DataFrame) -> DataFrame:
    """``M^T x M``: cells ``(j1, j2)`` summing ``a * b`` over entries sharing a row."""
    cells = canonical(m)
    left = cells.select("i", F.col("j").alias("j1"), F.col("v").alias("a"))
    right = cells.select("i", F.col("j").alias("j2"), F.col("v").alias("b"))
    products = row_join(left, right, "i", "j1").groupBy(PART, "j1", "j2")
    return products.agg(F.sum(F.col("a") * F.col("b")).alias("v")).drop(PART)


def triple_product(m: DataFrame, n: DataFrame) -> DataFrame:
    """``M x N x N^T`` as two chained sparse products: cells ``(i, k2)``."""
    c = multiply(m, n).select("i", "j", F.col("v").alias("a"))
    nt = canonical(n).select(F.col("i").alias("k2"), "j", F.col("v").alias("b"))
    products = row_join(materialize(c), nt, "j", "i").groupBy(PART, "i", "k2")
    return products.agg(F.sum(F.col("a") * F.col("b")).alias("v")).drop(PART)


def matrix_stats(table: DataFrame) -> DataFrame:
    """Per stored matrix: rows loaded, missing values, cells, extent and Frobenius norm."""
    loaded = table.where(F.col("matrix").isin("M", "N")).groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_rows_loaded"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("n_null_values"),
    )
    cells = sum_cells(table)
    per_cell = cells.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.countDistinct("i").alias("n_row_ids"),
        F.countDistinct("j").alias("n_col_ids"),
        F.max("i").alias("max_i"),
        F.max("j").alias("max_j"),
        F.count(F.when(F.col("v") == 0, 1)).alias("n_zero_cells"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("frobenius"),
    )
    return loaded.join(per_cell, "matrix", "left").select(
        "matrix",
        "n_rows_loaded",
        "n_null_values",
        F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        F.coalesce("n_row_ids", F.lit(0)).alias("n_row_ids"),
        F.coalesce("n_col_ids", F.lit(0)).alias("n_col_ids"),
        "max_i",
        "max_j",
        F.coalesce("n_zero_cells", F.lit(0)).alias("n_zero_cells"),
        F.coalesce("frobenius", F.lit(0.0)).alias("frobenius"),
    )


def _largest_ritz(alphas: list[float], betas: list[float]) -> tuple[float, float]:
    """Largest eigenvalue of the Lanczos tridiagonal matrix and its residual weight."""
    k = len(alphas)
    t = np.diag(alphas)
    for r, b in enumerate(betas[: k - 1]):
        t[r, r + 1] = t[r + 1, r] = b
    vals, vecs = np.linalg.eigh(t)
    return float(vals[-1]), float(abs(vecs[-1, -1]))


def top_singular_value(entries: DataFrame, tol: float = 1e-7) -> float:
    """Largest singular value of the canonical matrix, by Lanczos on ``M^T M``.

    Every vector lives in a DataFrame keyed by column index and every product is
    a join plus a grouped sum, so no vector or matrix passes through the driver;
    only the scalar Lanczos coefficients do. Each step is checkpointed. The cells are saved
    by column and by row, so a step shuffles only partial sums. A matrix
    with a NaN or infinite cell has no such value: NaN.
    """
    cells = materialize(canonical(entries).select("i", "j", "v"))
    by_column = SavedEdges.save(cells.select(F.col("j").alias("src"), F.col("i").alias("dst"), "v"))
    by_row = SavedEdges.save(cells.select(F.col("i").alias("src"), F.col("j").alias("dst"), "v"))
    cols = cells.select("j").distinct()
    # A fixed pseudo-random start vector, the same under any partitioning.
    start = cols.select("j", (F.abs(F.xxhash64(F.lit(17), "j")) % 1000 / 1000.0 + 0.5).alias("x"))
    norm = start.agg(F.sqrt(F.sum(F.col("x") * F.col("x")))).first()[0]
    if not norm:
        return 0.0
    q = materialize_by(start.select("j", (F.col("x") / F.lit(norm)).alias("q"), F.lit(0.0).alias("p")), "j")
    alphas: list[float] = []
    betas: list[float] = []
    beta_prev = 0.0
    while True:
        met = by_column.join(q.select(F.col("j").alias("src"), "q"))
        u = met.groupBy(F.col("dst").alias("src")).agg(F.sum(F.col("v") * F.col("q")).alias("u"))
        w = by_row.join(u).groupBy(F.col("dst").alias("j")).agg(F.sum(F.col("v") * F.col("u")).alias("w"))
        state = q.join(w.hint("shuffle_hash"), "j", "left")
        state = materialize_by(state.select("j", "q", "p", F.coalesce("w", F.lit(0.0)).alias("w")), "j")
        alpha = state.agg(F.sum(F.col("q") * F.col("w"))).first()[0] or 0.0
        resid = state.select(
            "j", "q", (F.col("w") - F.lit(alpha) * F.col("q") - F.lit(beta_prev) * F.col("p")).alias("r")
        )
        beta = math.sqrt(resid.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0)
        if not math.isfinite(alpha + beta):
            return math.nan
        alphas.append(alpha)
        betas.append(beta)
        theta, weight = _largest_ritz(alphas, betas)
        # The residual bounds the distance to a true eigenvalue.
        if beta * weight <= tol * theta or beta == 0.0:
            return math.sqrt(max(theta, 0.0))
        q = materialize_by(resid.select("j", (F.col("r") / F.lit(beta)).alias("q"), F.col("q").alias("p")), "j")
        beta_prev = beta


def row_cosine_top_k(m: DataFrame, k: int = 5) -> DataFrame:
    """For each row of canonical M, the ``k`` other rows with highest cosine.

    Dot products come from a self-join on the column index (the sparse product
    ``M x M^T``). A row's products are summed and ranked in one task.
    """
    cells = canonical(m).select("i", "j", "v")
    norms = cells.groupBy("i").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")).where(F.col("norm") > 0)
    cells = materialize(cells.join(norms, "i"))
    left = cells.select("i", "j", F.col("v").alias("a"), "norm")
    right = cells.select(F.col("i").alias("other"), "j", F.col("v").alias("b"), F.col("norm").alias("norm2"))
    scored = (
        row_join(left, right, "j", "i")
        .where(F.col("i") != F.col("other"))
        .groupBy(PART, "i", "other", "norm", "norm2")
        .agg(F.sum(F.col("a") * F.col("b")).alias("dot"))
        .where(F.col("dot") != 0)
        .select(PART, "i", "other", (F.col("dot") / (F.col("norm") * F.col("norm2"))).alias("cosine"))
    )
    w = Window.partitionBy(PART, "i").orderBy(F.col("cosine").desc(), F.col("other"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("i", F.col("rank").cast("int"), "other", "cosine")
    )


def product_top_cells(m: DataFrame, n: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cells of ``M x N`` with largest absolute value, ranked."""
    cells = multiply(m, n)
    ranked = ranked_top(cells, k, [F.abs("v").desc(), F.col("i"), F.col("j")])
    return ranked.select(F.col("rank").cast("int"), "i", "j", "v")


def differing_cells(computed: DataFrame, solution: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Cells in which two matrices (``i, j, v``, one row per cell) differ: ``i, j, v_computed, v_solution``.

    A cell differs if only one matrix has it (the other value is NULL), or if the values are more than
    ``tolerance`` apart. Equal infinities and two NaN are the same; NaN differs from any number.
    """
    sides = [m.select("i", "j", F.struct("v").alias(name)) for m, name in ((computed, "a"), (solution, "b"))]
    a, b = F.col("a.v"), F.col("b.v")
    apart = ~a.eqNullSafe(b) & (F.abs(a - b) > tolerance)
    missing = F.col("a").isNull() | F.col("b").isNull()
    return (
        sides[0].join(sides[1], ["i", "j"], "full")
        .where(missing | apart)
        .select("i", "j", a.alias("v_computed"), b.alias("v_solution"))
    )
