"""Aggregates over a follower table.

A follower table has one row per loaded ``user,follower`` line: ``user_id`` is the
followed account and ``follower_id`` the raw second field, which may hold several
follower tokens. Every row counts, repeats included; a row whose field lists a
token twice counts it twice.

All operators are plain DataFrame plans. Aggregations are hash aggregates with a
map-side partial step, so a hot account or a prolific follower is combined inside
each task before the shuffle and never gathers its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.text import strip_space, tokens, utc_date
from graphloom.sources.tables import materialize


def follow_tokens(edges: DataFrame) -> DataFrame:
    """One row per follower token: ``follower_id`` (the token) and ``account``.

    ``account`` is ``user_id`` trimmed of white space, NULL when it is missing or
    empty; rows with no token emit nothing.
    """
    account = strip_space("user_id")
    return edges.select(
        F.when(account != "", account).alias("account"),
        F.explode(tokens("follower_id")).alias("follower_id"),
    )


def account_follows(edges: DataFrame) -> DataFrame:
    """Follows with a usable account: ``account``, ``follower_id``."""
    return follow_tokens(edges).where(F.col("account").isNotNull())


def following_counts(edges: DataFrame) -> DataFrame:
    """Follows made by every follower token, repeats included.

    Columns ``follower_id``, ``n_following``. The account plays no part.
    """
    return (
        edges.select(F.explode(tokens("follower_id")).alias("follower_id"))
        .groupBy("follower_id")
        .agg(F.count(F.lit(1)).alias("n_following"))
    )


def count_histogram(df: DataFrame, value: str, count_name: str) -> DataFrame:
    """Number of rows per value of ``value``: columns ``value``, ``count_name``."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias(count_name))


def following_histogram(edges: DataFrame) -> DataFrame:
    """For each n, the number of follower tokens with exactly n follows."""
    return count_histogram(following_counts(edges), "n_following", "n_users")


def follower_counts(edges: DataFrame) -> DataFrame:
    """Per followed account: ``n_follows`` and ``n_followers`` (distinct tokens)."""
    return account_follows(edges).groupBy("account").agg(
        F.count(F.lit(1)).alias("n_follows"),
        F.countDistinct("follower_id").alias("n_followers"),
    )


def distinct_followers(edges: DataFrame) -> DataFrame:
    """Per account, its number of distinct follower tokens."""
    return (
        account_follows(edges)
        .distinct()
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("n_followers"))
    )


def follower_histogram(edges: DataFrame) -> DataFrame:
    """For each f, the number of accounts with exactly f distinct followers."""
    return count_histogram(distinct_followers(edges), "n_followers", "n_accounts")


def ranked_top(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered from 1.

    The limit runs as a distributed top-k (each task keeps its best ``k``); the
    numbering then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))


def top_followed_accounts(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most distinct followers; ties by account text."""
    ranked = ranked_top(distinct_followers(edges), k, [F.col("n_followers").desc(), F.col("account")])
    return ranked.select(F.col("rank").cast("int"), "account", "n_followers")


def distinct_following_distribution(edges: DataFrame) -> DataFrame:
    """For each d, the number of tokens following exactly d distinct accounts."""
    per_token = (
        account_follows(edges).distinct().groupBy("follower_id").agg(F.count(F.lit(1)).alias("n_accounts_followed"))
    )
    return count_histogram(per_token, "n_accounts_followed", "n_users")


def duplicate_follow_edges(edges: DataFrame) -> DataFrame:
    """Every (account, follower token) link that occurs two or more times."""
    return (
        account_follows(edges)
        .groupBy("account", "follower_id")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
        .where(F.col("n_occurrences") >= 2)
    )


def follow_arcs(edges: DataFrame) -> DataFrame:
    """Distinct arcs ``src`` (follower token) -> ``dst`` (account), self-follows dropped."""
    return (
        account_follows(edges)
        .where(F.col("follower_id") != F.col("account"))
        .select(F.col("follower_id").alias("src"), F.col("account").alias("dst"))
        .distinct()
    )


def follow_nodes(edges: DataFrame) -> DataFrame:
    """Every account with a follow and every follower token, once: column ``node``."""
    follows = account_follows(edges)
    return (
        follows.select(F.explode(F.array("account", "follower_id")).alias("node"))
        .distinct()
    )


def mutual_follow_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of nodes that follow each other, smaller first."""
    arcs = follow_arcs(edges)
    forward = arcs.where(F.col("src") < F.col("dst"))
    backward = arcs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst")
    )
    return forward.join(backward, ["src", "dst"], "left_semi").select(
        F.col("src").alias("account_a"), F.col("dst").alias("account_b")
    )


def daily_follow_counts(edges: DataFrame) -> DataFrame:
    """Per UTC day of ``followed_at``: rows, follows and distinct follower tokens."""
    per_token = edges.where(F.col("followed_at").isNotNull()).select(
        utc_date("followed_at").alias("day"),
        F.posexplode_outer(tokens("follower_id")).alias("pos", "token"),
    )
    return per_token.groupBy("day").agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1)).alias("n_rows"),
        F.count("token").alias("n_follows"),
        F.countDistinct("token").alias("n_followers"),
    )


_LOW_BITS = (1 << 33) - 1


def numbered(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Number all rows from 1 in the given order.

    The rows are sorted in parallel and numbered within each partition; a table
    with one row per partition holds how many rows come before it.
    """
    coded = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    rows = coded.withColumn("_part", F.shiftright("_id", 33))
    before = (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before")
    offsets = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", before)
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return rows.join(F.broadcast(offsets), "_part").select(*df.columns, place.alias(name))


def text_ordered(df: DataFrame, key: str, pos_name: str = "pos") -> DataFrame:
    """Number the rows of a keyed result by its key written as text.

    This is the order of a text-keyed sort, where ``10`` comes before ``2``.
    """
    return numbered(df, [F.col(key).cast("string")], pos_name)


def histogram_text_order(edges: DataFrame) -> DataFrame:
    """The following histogram numbered in text order of ``n_following``."""
    return text_ordered(following_histogram(edges), "n_following").select("pos", "n_following", "n_users")


def sort_by_key(df: DataFrame, keys: list[str], as_text: bool = False) -> DataFrame:
    """Order rows by ``keys``; with ``as_text`` the keys compare as their text, so 10 precedes 2."""
    return df.orderBy(*[F.col(k).cast("string") if as_text else F.col(k) for k in keys])
