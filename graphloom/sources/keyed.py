"""Saved tables split by a hash of their key, so that an update reads and writes only the parts it touches."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.text import fail_if_exists, fs_path, is_complete, path_exists


@dataclass(frozen=True)
class KeyedTables:
    """Tables below one folder that are updated together. ``tables`` gives each one's key column and schema.

    An update writes a new folder with the changed parts, and last the list of the folders that now
    hold each part. Readers follow the newest complete list: they see all of an update or
    nothing of it, and an interrupted one can be repeated. Nothing is overwritten or deleted.
    One writer at a time.
    """

    spark: SparkSession
    path: str
    tables: dict[str, tuple[str, str]]
    parts: int = 64

    def create(self) -> KeyedTables:
        """Check that nothing is saved here yet."""
        fail_if_exists(self.spark, self.path)
        return self

    def _part(self, table: str) -> Column:
        return F.pmod(F.xxhash64(self.tables[table][0]), F.lit(self.parts)).cast("int")

    def _names(self, path: str) -> list[str]:
        if not path_exists(self.spark, path):
            return []
        fs, folder = fs_path(self.spark, path)
        return sorted(status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory())

    def _current(self) -> tuple[int, dict[tuple[str, int], str]]:
        """Number of the last update, and the folder of every part."""
        for name in reversed(self._names(self.path)):
            listed = f"{self.path}/{name}/list"
            if is_complete(self.spark, listed):
                rows = self.spark.read.parquet(listed).collect()
                return int(name.split("-")[0]), {(row.table, row.part): row.folder for row in rows}
        return -1, {}

    def folders(self, table: str, keys: DataFrame | None = None) -> list[str]:
        """The folders that hold a table, or those of its parts that ``keys`` fall into."""
        found = {part: folder for (name, part), folder in self._current()[1].items() if name == table}
        if keys is None:
            return list(found.values())
        wanted = keys.select(self._part(table).alias("part")).distinct().collect()
        return [found[row.part] for row in wanted if row.part in found]

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """A table's current rows. With ``keys``, a table with its key column, only the parts they fall into."""
        schema = self.tables[table][1]
        folders = self.folders(table, keys)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, changed: dict[str, DataFrame]) -> None:
        """Replace every part that the rows fall into by those rows; other parts stay as they are."""
        number, current = self._current()
        target = f"{self.path}/{number + 1:010d}-{uuid.uuid4().hex}"
        for table, rows in changed.items():
            # Rebalancing spreads a part with a frequent key over several tasks.
            split = rows.withColumn("part", self._part(table)).hint("rebalance", F.col("part"))
            split.write.partitionBy("part").parquet(f"{target}/{table}")
            for name in self._names(f"{target}/{table}"):
                current[table, int(name.removeprefix("part="))] = f"{target}/{table}/{name}"
        rows = [(table, part, folder) for (table, part), folder in current.items()]
        listed = self.spark.createDataFrame(rows, "table string, part int, folder string")
        listed.coalesce(1).write.parquet(f"{target}/list")
