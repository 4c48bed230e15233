"""Approximate answers with bounded memory: quantiles, distinct counts, heavy
hitters, two-hop reach sketches and sampled products.

Sketches are built per task and merged; nothing gathers raw rows of a group in
one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.follows import account_follows, following_counts
from graphloom.operators.matrix import multiply

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_quantiles(values: DataFrame, column: str, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``column`` with rank error at most ``1/accuracy`` of the rows.

    Uses Spark's mergeable quantile summaries (Greenwald-Khanna), one pass.
    """
    qs = list(quantiles)
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("x"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("x").alias("x"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.x").cast("long").alias(column)
    )


def approx_following_quantiles(edges: DataFrame) -> DataFrame:
    """Quantiles of follows per follower token."""
    return approx_quantiles(following_counts(edges), "n_following")


def approx_distinct_followers(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct followers per account from HyperLogLog sketches (about 0.8% error at lg_k=14)."""
    return account_follows(edges).groupBy("account").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("follower_id", lg_k)).alias("n_followers_est")
    )


def heavy_hitters(keys: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Keys holding more than ``share`` of the rows, with estimated counts, in one pass.

    Uses Spark's mergeable frequent-items sketch with up to ``counters`` counters.
    Keys whose estimate clears three quarters of the share threshold are returned.
    With the default counters this includes every key above ``share`` and no key at
    or below half of it.
    """
    wanted = min(counters, math.ceil(4 / (3 * share)) + 1)
    found = keys.select(F.col(keys.columns[0]).cast("string").alias("key")).agg(
        F.expr(f"approx_top_k(key, {wanted}, {counters})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return found.select("total", F.explode("top").alias("t")).where(F.col("t.count") > 0.75 * share * F.col("total")).select(
        F.col("t.item").alias("key"), F.col("t.count").alias("est")
    )


def approx_top_followed(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts with more than ``share`` of all follows, with estimated follow counts."""
    hits = heavy_hitters(account_follows(edges).select("account"), share)
    return hits.select(F.col("key").alias("account"), F.col("est").cast("long").alias("n_follows_est"))


def approx_two_hop_reach(arcs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per node with an arc out: estimated distinct nodes c != f two arcs away.

    Every middle node b keeps an HLL sketch of its out-neighbours; a node's
    estimate is the union of the sketches of the nodes it points to, less one
    when it reaches itself (it follows someone who follows it back), which is
    checked exactly.
    """
    sketches = arcs.groupBy(F.col("src").alias("b")).agg(F.hll_sketch_agg("dst", lg_k).alias("s"))
    first = arcs.select(F.col("src").alias("f"), F.col("dst").alias("b"))
    est = first.join(sketches, "b", "left").groupBy("f").agg(
        F.hll_union_agg("s", True).alias("u")
    )
    back = arcs.select(F.col("dst").alias("f"), F.col("src").alias("b"))
    mutual = first.join(back, ["f", "b"], "left_semi").select("f").distinct().withColumn("self", F.lit(1))
    return est.join(mutual, "f", "left").select(
        F.col("f").alias("follower_id"),
        F.greatest(
            F.coalesce(F.hll_sketch_estimate("u"), F.lit(0)) - F.coalesce("self", F.lit(0)), F.lit(0)
        ).cast("long").alias("n_two_hop_est"),
    )


def sampled_product(m: DataFrame, n: DataFrame, error: float = 0.1, seed: int = 11) -> DataFrame:
    """Unbiased estimate of ``M x N`` from a sample of N's entries.

    ``error`` is the aimed relative error in the Frobenius norm. An entry's weight w
    is its size times the norm of the column of M that it meets. It is kept with
    probability w / (w + t) and divided by it, where t = error^2 * sum(w^2) / sum(w).
    One rule holds for all entries and sizes. The draw is a hash of the entry's id
    and the seed, so the sample is repeatable.
    """
    norms = m.groupBy(F.col("j").alias("k")).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))
    weighted = n.join(norms, n["i"] == norms["k"]).withColumn("w", F.abs("v") * F.col("norm"))
    sums = weighted.agg(F.sum(F.col("w") * F.col("w")).alias("squares"), F.sum("w").alias("total")).first()
    threshold = error * error * sums["squares"] / sums["total"] if sums["total"] else 0.0
    steps = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), "entry_id"), F.lit(steps)) / F.lit(float(steps))
    rate = F.col("w") / (F.col("w") + F.lit(threshold))
    sample = weighted.where((F.col("w") > 0) & (draw < rate)).select("entry_id", "i", "j", (F.col("v") / rate).alias("v"))
    return multiply(m, sample)
