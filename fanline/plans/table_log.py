"""The stored record of what happened to a warehouse's tables.

Every append, rewrite, removal and change of columns adds one file of entries,
one entry for each table that it touched.  A file appears at once and complete,
so a step that broke off leaves no trace, and a step over many tables takes
effect in all of them or none.

The commits in force are those added and never removed.  That doesn't depend on
the order of entries, so several writers may log at the same time.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = ("logged_us bigint, dataset string, table_name string, columns string, "
         "added array<string>, removed array<string>")


@dataclass(frozen=True)
class Change:
    """What one step did to one table; ``columns`` are those the table has after it, as DDL."""

    dataset: str
    table: str
    columns: str
    added: Sequence[str] = ()
    removed: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """A table after one step: its number from 1, its columns and the commits in force."""

    number: int
    logged_us: int
    columns: str
    commits: tuple[str, ...]


class TableLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last = 0

    def append(self, changes: Sequence[Change]) -> None:
        """Log one step; nothing if it touched no table."""
        if not changes:
            return
        self._last = max(time.time_ns() // 1000, self._last + 1)
        rows = [(self._last, c.dataset, c.table, c.columns, list(c.added), list(c.removed)) for c in changes]
        self.spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").parquet(self.path)

    def entries(self) -> DataFrame | None:
        """All entries, or None before the first."""
        try:
            return self.spark.read.schema(ENTRY).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self) -> list[Change]:
        """Each table's latest columns and, as ``added``, the commits in force."""
        entries = self.entries()
        if entries is None:
            return []
        lists = entries.groupBy("dataset", "table_name").agg(
            F.max_by("columns", "logged_us").alias("columns"),
            F.array_sort(F.array_except(F.flatten(F.collect_list("added")), F.flatten(F.collect_list("removed")))).alias("commits"))
        return [Change(*row) for row in lists.orderBy("dataset", "table_name").collect()]

    def versions(self, dataset: str, table: str) -> list[Version]:
        """The steps that changed a table's rows, oldest first; repeating a commit is no new step."""
        entries = self.entries()
        if entries is None:
            return []
        own = entries.where((F.col("dataset") == dataset.upper()) & (F.col("table_name") == table))
        found: list[Version] = []
        force: dict[str, None] = {}
        for row in own.orderBy("logged_us").collect():
            after = {c: None for c in [*force, *row.added] if c not in row.removed}
            if after.keys() != force.keys():
                force = after
                found.append(Version(len(found) + 1, row.logged_us, row.columns, tuple(force)))
        return found
