"""Saved results that are brought up to date when further input files arrive, without starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import matrix
from graphloom.operators.partition import assign_vertices, first_positions, first_seeds, improved_assignment
from graphloom.sources.keyed import KeyedTables
from graphloom.sources.lines import first_deliveries, parse_follow_lines
from graphloom.sources.tables import materialize
from graphloom.sources.versions import VersionedTables

# ------------------------------------------------------------------- matrix product


def _operands(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return tuple(entries.where(F.col("matrix") == name).select("i", "j", "v") for name in ("M", "N"))


def _inputs(entries: DataFrame) -> dict[str, DataFrame]:
    """What a product store keeps of its input: the usable entries and the names of all files."""
    usable = entries.where(F.col("v").isNotNull() & F.col("matrix").isin("M", "N"))
    return {
        "entries": usable.select("matrix", "i", "j", "v"),
        "files": entries.select("matrix", "src_file").distinct(),
    }


def save_product(entries: DataFrame, path: str) -> VersionedTables:
    """Multiply M by N and save the product with the entries it came from.

    ``entries`` has ``matrix`` (M or N), ``i, j, v`` and ``src_file``.
    """
    tables = _inputs(entries)
    return VersionedTables.create(path, tables | {"cells": matrix.multiply(*_operands(tables["entries"]))})


def update_product(store: VersionedTables, entries: DataFrame) -> DataFrame:
    """Add the entries of further files to a saved product and return its cells.

    Only products with a new entry are worked out: new M by all of N, and old M by new N. Files
    that the store has seen are skipped, so applying them again changes nothing.
    """
    fresh = materialize(entries.join(store.all("files"), ["matrix", "src_file"], "left_anti"))
    if not fresh.isEmpty():
        tables = _inputs(fresh)
        operands = _operands(store.all("entries")) + _operands(tables["entries"])
        cells = matrix.updated_product(store.last("cells"), *operands)
        store.add(tables | {"cells": cells})
    return store.last("cells")


# ------------------------------------------------------------------ graph partition


def save_partition(adj: DataFrame, path: str, k: int = 10, max_depth: int = 8) -> VersionedTables:
    """Assign every vertex to its nearest seed and save the assignment with the graph."""
    seeds = first_seeds(adj, k)
    return VersionedTables.create(
        path,
        {
            "assignment": assign_vertices(adj, seeds, max_depth),
            "seeds": first_positions(adj).join(seeds.select("vertex_id"), "vertex_id"),
            "lines": adj.select("vertex_id", "adjacent"),
            "files": adj.select("src_file").distinct(),
        },
    )


def update_partition(store: VersionedTables, adj: DataFrame, k: int = 10, max_depth: int = 8) -> DataFrame:
    """Add further graph files to a saved partition and return the assignment.

    New edges and seeds only bring seeds closer. So the search starts from them and spreads only
    from vertices whose depth or seed improves. If the new lines come before a saved seed and
    push it out, the whole graph is searched again. Files that the store has seen are skipped.
    """
    fresh = materialize(adj.join(store.all("files"), "src_file", "left_anti"))
    if fresh.isEmpty():
        return store.last("assignment")
    saved = store.last("seeds")
    positions = saved.unionByName(first_positions(fresh)).groupBy("vertex_id").agg(
        F.min(F.struct("src_file", "line_no")).alias("place")
    )
    positions = positions.select("vertex_id", "place.*")
    seeds = materialize(positions.join(first_seeds(positions, k).select("vertex_id"), "vertex_id"))
    lines = store.all("lines").unionByName(fresh.select("vertex_id", "adjacent"))
    if saved.join(seeds, "vertex_id", "left_anti").isEmpty():
        assignment = improved_assignment(store.last("assignment"), lines, fresh, seeds, max_depth)
    else:
        assignment = assign_vertices(lines, seeds, max_depth)
    store.add(
        {
            "assignment": assignment,
            "seeds": seeds,
            "lines": fresh.select("vertex_id", "adjacent"),
            "files": fresh.select("src_file").distinct(),
        }
    )
    return store.last("assignment")


# ------------------------------------------------------------------- follower lines

_APPLIED = {"applied": ("file_name", "file_name string, line_no long")}
_COUNTS = {"counts": ("follower_id", "follower_id string, n_following long")}
_LINKS = {
    "links": (
        "user_id",
        "user_id string, follower_id string, n_follows long, first_event_at timestamp_ntz, last_event_at timestamp_ntz",
    ),
    "quarantine": ("file_name", "line_id long, file_name string, line_no long, reason string"),
}


def _new_lines(store: KeyedTables, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines that the store has not seen, each once, and the lines seen in the parts they belong to."""
    applied = store.read("applied", lines)
    fresh = materialize(first_deliveries(lines).join(applied, ["file_name", "line_no"], "left_anti"))
    seen = store.read("applied", fresh).unionByName(fresh.select("file_name", "line_no"))
    return fresh, seen


def save_counts(counts: DataFrame, path: str) -> KeyedTables:
    """Save follows per follower (``follower_id, n_following``), to be updated as lines land."""
    store = KeyedTables(counts.sparkSession, path, _COUNTS | _APPLIED).create()
    store.replace({"counts": counts.select("follower_id", F.col("n_following").cast("long"))})
    return store


def update_counts(store: KeyedTables, lines: DataFrame) -> DataFrame:
    """Add the follows of newly landed lines to saved counts and return all counts.

    Copies of a file line and lines that the store has seen are skipped, malformed or not.
    """
    fresh, seen = _new_lines(store, lines)
    if not fresh.isEmpty():
        follows, _ = parse_follow_lines(fresh)
        added = follows.groupBy("follower_id").agg(F.count(F.lit(1)).alias("n_following"))
        counts = store.read("counts", added).unionByName(added)
        store.replace(
            {"counts": counts.groupBy("follower_id").agg(F.sum("n_following").alias("n_following")), "applied": seen}
        )
    return store.read("counts")


def link_store(spark: SparkSession, path: str) -> KeyedTables:
    """An empty store of follow links, for `fold_follow_lines`."""
    return KeyedTables(spark, path, _LINKS | _APPLIED).create()


def fold_follow_lines(store: KeyedTables, lines: DataFrame) -> DataFrame:
    """Fold newly landed lines into one row per follow link and return all links.

    A link has its number of follows and its first and last event time. Copies of a file line and
    lines that the store has seen are skipped; malformed lines go to the table ``quarantine``. To
    read the links of a few accounts only, use ``store.read("links", accounts)``.
    """
    fresh, seen = _new_lines(store, lines)
    if not fresh.isEmpty():
        follows, bad = parse_follow_lines(fresh, keep=["event_at"])
        added = follows.select(
            "user_id", "follower_id", F.lit(1).cast("long").alias("n_follows"),
            F.col("event_at").alias("first_event_at"), F.col("event_at").alias("last_event_at"),
        )
        links = store.read("links", added).unionByName(added).groupBy("user_id", "follower_id").agg(
            F.sum("n_follows").alias("n_follows"),
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
        )
        store.replace(
            {"links": links, "quarantine": store.read("quarantine", bad).unionByName(bad), "applied": seen}
        )
    return store.read("links")
