"""Versioned storage for the active timetable, so readers never see a partially written release."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, lit

from timepoint.schemas import STOP_TIMES
from timepoint.sources.dataset import Dataset, read_parquet
from timepoint.sources.tables import ParquetTable
from timepoint.workspace import is_write_incomplete


class IncompleteTimetableError(RuntimeError):
    """Raised when a timetable write is in progress or has failed. Matching against it would lose arrivals."""


@dataclass(frozen=True)
class NetworkStore:
    """Versioned static tables under ``path``. Falls back to ``initial`` until a version is committed.

    Each version is written to a new directory and committed by adding one small file that points to it.
    Nothing is overwritten and no directory is renamed, so commits are also atomic on an object store.
    """

    initial: Dataset
    path: str

    def current(self) -> Dataset:
        """Return the current version's tables as a snapshot that later commits do not affect."""
        latest = self._newest()
        return (
            Dataset(self.initial.spark, f"{self.path}/{latest['folder']}")
            if latest
            else self.initial
        )

    @contextmanager
    def new_version(self) -> Iterator[Dataset]:
        """Yield a new dataset to write all tables to, and commit it only if the block succeeds."""
        spark, latest = self.initial.spark, self._newest()
        version = latest["number"] + 1 if latest else 1
        folder = f"version-{version}-{uuid.uuid4().hex[:8]}"
        yield Dataset(spark, f"{self.path}/{folder}")
        entry = {"number": lit(version), "folder": lit(folder)}
        self._versions.append(spark.range(1, numPartitions=1).withColumns(entry))

    @property
    def _versions(self) -> ParquetTable:
        columns = {"number": "bigint", "folder": "string"}
        return ParquetTable(self.initial.spark, f"{self.path}/versions", columns)

    def _newest(self) -> Row | None:
        return self._versions.read().orderBy(desc("number")).first()


def read_timetable(spark: SparkSession, timetable: str | NetworkStore) -> DataFrame:
    """Read stop times from a path or a store's current version, raising if the write is incomplete."""
    path = (
        timetable
        if isinstance(timetable, str)
        else timetable.current().path("stop_times")
    )
    if is_write_incomplete(spark, path):
        raise IncompleteTimetableError(f"{path} has not been written completely")
    return read_parquet(spark, path, STOP_TIMES)
