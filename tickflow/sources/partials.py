"""Aggregates that a stream keeps adding to, stored by day.

A micro-batch writes the aggregates of its own rows, and readers merge what all batches
wrote for a key.  So rows may come in any order and any time late, no state is
held, and a batch that runs again replaces what it wrote before.  Only the days that a batch touches are read while the stream runs.

Batches leave many small files.  Compaction merges those of a day into a new part, which readers then take
in place of the old ones.  The old ones are removed once it is complete, if this process wrote them; what earlier
runs left is ignored and can be removed by whoever owns the storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.files import child_names, path_exists, remove_folder

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null

FILE_ROWS = 500_000  # that one task writes of a batch

_written: set[str] = set()  # folders that this process wrote


@dataclass(frozen=True)
class PartialTable:
    """``schema`` (DDL) lists all columns; ``merge`` has a SQL aggregate for each one that isn't a key.  Rows come with a ``day``."""

    root: str
    keys: tuple[str, ...]
    schema: str
    merge: dict[str, str]

    def _part(self, day: date | None, name: str) -> str:
        return f"{self.root.rstrip('/')}/day={NO_DAY if day is None else day}/part={name}"

    def add(self, rows: DataFrame, batch_id: int) -> list[date | None]:
        """Write a batch's aggregates, in place of those it wrote before, and return the days they fall on."""
        rows.persist()
        try:
            sizes = rows.groupBy("day").count().collect()
            days = [r["day"] for r in sizes]
            if days:
                # Tasks with rows of every day would each write a file per day, so each task gets a range of keys.
                files = -(-sum(r["count"] for r in sizes) // FILE_ROWS)
                part = rows.repartitionByRange(files, "day", *self.keys).withColumn("part", F.lit(f"{batch_id:012d}"))
                part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "part").parquet(self.root)
                _written.update(self._part(day, f"{batch_id:012d}") for day in days)
        finally:
            rows.unpersist()
        return days

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], f"{self.schema}, day date")
        return spark.read.schema(f"{self.schema}, day date").option("basePath", self.root).parquet(*folders)

    def batch(self, spark: SparkSession, days: list[date | None], batch_id: int) -> DataFrame:
        """The aggregates that one batch wrote."""
        return self._read(spark, [self._part(day, f"{batch_id:012d}") for day in days])

    def days(self, spark: SparkSession) -> list[date | None]:
        names = child_names(spark, self.root) if path_exists(spark, self.root) else []
        found = [name.removeprefix("day=") for name in names if name.startswith("day=")]
        return [None if name == NO_DAY else date.fromisoformat(name) for name in found]

    def _parts(self, spark: SparkSession, day: date | None) -> tuple[list[str], list[str]]:
        """Names of the parts of a day to read, and of those that a compaction has replaced."""
        names = sorted(name.removeprefix("part=") for name in child_names(spark, self._part(day, "").rpartition("/")[0]))
        merged = [name for name in names if name.startswith("upto-") and path_exists(spark, self._part(day, name) + "/_SUCCESS")]
        newest = merged[-1] if merged else "upto-"
        later = [name for name in names if not name.startswith("upto-") and name > newest.removeprefix("upto-")]
        current = merged[-1:] + later
        return current, [name for name in names if name not in current]

    def read(self, spark: SparkSession, days: list[date | None] | None = None) -> DataFrame:
        """One row for each key (and day), merged over all batches; only for the given days, if any are named."""
        days = self.days(spark) if days is None else days
        rows = self._read(spark, [self._part(day, name) for day in days for name in self._parts(spark, day)[0]])
        return rows.groupBy("day", *self.keys).agg(*(F.expr(how).alias(column) for column, how in self.merge.items()))

    def compact(self, spark: SparkSession, days: list[date | None] | None = None) -> None:
        """Merge the parts of each day into one.  A day without new parts stays as it is."""
        for day in self.days(spark) if days is None else days:
            current, _ = self._parts(spark, day)
            if len(current) > 1:
                target = self._part(day, "upto-" + current[-1].removeprefix("upto-"))
                self.read(spark, [day]).drop("day").write.mode("overwrite").parquet(target)
                _written.add(target)
            for name in self._parts(spark, day)[1]:
                if (folder := self._part(day, name)) in _written:
                    remove_folder(spark, folder)
                    _written.discard(folder)
