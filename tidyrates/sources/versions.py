"""Stored tables that change by whole parts and survive interrupted writes.

A table's rows lie in parts, each in a folder of its own.  A version of the table is one
small file that names all its parts.  A write first puts its rows into new folders and
then adds the next version; if it breaks off before that, readers still see the last
version, and the next attempt starts with new folders.  Rows are never changed in place, so
readers may go on while a writer works.

A version names every part, so opening the table costs the same after a thousand writes
as after ten.  Nothing is deleted: folders that no current version names may be removed by
your own retention rule.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyrates.sources.sinks import is_complete, write_table

MERGED = 16  # appended parts of one size that are merged into a larger one


class Part(NamedTuple):
    """``name`` is the calendar month of a month table's part; ``batch_id`` is the batch that wrote it."""

    name: str
    folder: str
    batch_id: int
    level: int


class VersionedTable:
    """The parts of a table under ``path``, written by one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._seen = -1  # a version known to exist

    def newest(self) -> int:
        """Number of the newest complete version, or -1.  Versions have no gaps, so steps double, then halve."""
        exists = lambda version: is_complete(self.spark, f"{self.path}/versions/{version}")
        step = 1
        while exists(self._seen + step):
            self._seen, step = self._seen + step, 2 * step
        while step > 1:
            step //= 2
            if exists(self._seen + step):
                self._seen += step
        return self._seen

    def parts(self, version: int | None = None) -> list[Part]:
        """The parts of a version, by default the newest."""
        version = self.newest() if version is None else version
        if version < 0:
            return []
        stored = self.spark.read.schema("attempt string, parts array<struct<name: string, folder: string, batch_id: bigint, level: int>>")
        # An attempt that broke off at the last moment may have left its file beside the next one's, with the same rows.
        row = min(stored.parquet(f"{self.path}/versions/{version}").collect(), key=lambda r: r.attempt)
        return [Part(*part) for part in row.parts]

    def has(self, batch_id: int) -> bool:
        """Whether the batch, or a later one, has been written."""
        return any(part.batch_id >= batch_id for part in self.parts())

    def _rows(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{part.folder}" for part in parts])

    def _publish(self, parts: list[Part]) -> None:
        version = self.newest() + 1
        row = self.spark.createDataFrame([(uuid.uuid4().hex, parts)], "attempt string, parts array<struct<name: string, folder: string, batch_id: bigint, level: int>>")
        write_table(row.coalesce(1), f"{self.path}/versions/{version}", mode="append")


class MonthTable(VersionedTable):
    """A table with one part per calendar month, of which a write replaces only those it has rows for."""

    def versions(self, version: int | None = None) -> dict[str, int]:
        """Each month with the batch that last wrote it."""
        return {part.name: part.batch_id for part in self.parts(version)}

    def read(self, months: list[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest, or those of ``months``."""
        return self._rows([part for part in self.parts(version) if months is None or part.name in months])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the current rows of the months they fall in, unless the batch has been written."""
        current = self.parts()
        if any(part.batch_id >= batch_id for part in current):
            return
        folder = f"rows/{batch_id}-{uuid.uuid4().hex[:12]}"
        write_table(with_month(rows.select(*self.schema.fieldNames())).hint("rebalance", "_ym"), f"{self.path}/{folder}", "_ym")
        months = [r["_ym"] for r in self.spark.read.schema("_ym string").parquet(f"{self.path}/{folder}").distinct().collect()]
        written = [Part(month, f"{folder}/_ym={month}", batch_id, 0) for month in months]
        self._publish([part for part in current if part.name not in months] + written)


class BatchTable(VersionedTable):
    """A table to which every batch adds rows.  Small parts are merged as they gather, as long as rows stay the same."""

    def read(self) -> DataFrame:
        return self._rows(self.parts())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, unless they have been added."""
        parts = self.parts()
        if any(part.batch_id >= batch_id for part in parts):
            return
        rows, level = rows.select(*self.schema.fieldNames()), 0
        while len(small := [part for part in parts if part.level == level]) >= MERGED - 1:
            rows, level = rows.unionByName(self._rows(small)), level + 1
            parts = [part for part in parts if part not in small]
        self._add(rows, batch_id, level, parts)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Put the rows of a batch in the place of all others, unless that has been done."""
        if not self.has(batch_id):
            self._add(rows.select(*self.schema.fieldNames()), batch_id, 0, [])

    def _add(self, rows: DataFrame, batch_id: int, level: int, parts: list[Part]) -> None:
        folder = f"rows/{batch_id}-{uuid.uuid4().hex[:12]}"
        write_table(rows.hint("rebalance"), f"{self.path}/{folder}")
        self._publish([*parts, Part("", folder, batch_id, level)])


def with_month(rows: DataFrame) -> DataFrame:
    """Add ``_ym``, the calendar month of a row's date, or of its year and month number."""
    date = "rate_date" if "rate_date" in rows.columns else F.make_date("rate_year", "month_num", F.lit(1))
    return rows.withColumn("_ym", F.date_format(date, "yyyy-MM"))
