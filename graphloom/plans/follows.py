"""Follower-graph reports over a stored ``follow_edges`` table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.operators import follows
from graphloom.sources.tables import read_table


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "follow_edges")


def following_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follows made by every follower token, repeats included."""
    return follows.following_counts(_edges(spark, base_dir))


def following_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each n, how many follower tokens made exactly n follows."""
    return follows.following_histogram(_edges(spark, base_dir))


def follower_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, its follows and distinct followers."""
    return follows.follower_counts(_edges(spark, base_dir))


def follower_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each f, how many accounts have exactly f distinct followers."""
    return follows.follower_histogram(_edges(spark, base_dir))


def top_followed_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 accounts with most distinct followers, ranked."""
    return follows.top_followed_accounts(_edges(spark, base_dir), 100)


def distinct_following_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of distinct accounts followed per follower token."""
    return follows.distinct_following_distribution(_edges(spark, base_dir))


def duplicate_follow_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links that occur more than once, with their number of occurrences."""
    return follows.duplicate_follow_edges(_edges(spark, base_dir))


def mutual_follow_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of nodes that follow each other."""
    return follows.mutual_follow_pairs(_edges(spark, base_dir))


def daily_follow_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, follows and distinct followers per day of the follow time."""
    return follows.daily_follow_counts(_edges(spark, base_dir))


def histogram_text_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The following histogram in text order of its key."""
    return follows.histogram_text_order(_edges(spark, base_dir))
