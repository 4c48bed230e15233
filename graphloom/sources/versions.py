"""Sets of tables that are updated together and read as one version."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from graphloom.sources.text import fail_if_exists, fs_path, path_exists

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class VersionedTables:
    """Tables below one folder, where every update writes a folder of its own.

    A table is either replaced, and then read from the last version, or added to, and then
    read from all versions. A version counts once its marker file is written after all its
    tables, so an interrupted update is ignored and can be repeated. One writer at a time.
    """

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, path: str, tables: dict[str, DataFrame]) -> VersionedTables:
        """Start with these tables; fails if the folder exists."""
        spark = next(iter(tables.values())).sparkSession
        fail_if_exists(spark, path)
        store = cls(spark, path)
        store.add(tables)
        return store

    def versions(self) -> list[str]:
        """Folders of the complete versions, oldest first."""
        if not path_exists(self.spark, self.path):
            return []
        fs, folder = fs_path(self.spark, self.path)
        names = sorted(status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory())
        return [f"{self.path}/{name}" for name in names if path_exists(self.spark, f"{self.path}/{name}/{_COMPLETE}")]

    def last(self, table: str) -> DataFrame:
        """A replaced table as of the last version."""
        found = self.versions()
        if not found:
            raise FileNotFoundError(f"no complete version in {self.path}")
        return self.spark.read.parquet(f"{found[-1]}/{table}")

    def all(self, table: str) -> DataFrame:
        """All rows of a table that every version adds to."""
        return self.spark.read.parquet(*(f"{version}/{table}" for version in self.versions()))

    def add(self, tables: dict[str, DataFrame]) -> None:
        """Write the next version."""
        target = f"{self.path}/v{len(self.versions()):08d}-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{target}/{name}")
        fs, marker = fs_path(self.spark, f"{target}/{_COMPLETE}")
        fs.create(marker).close()
