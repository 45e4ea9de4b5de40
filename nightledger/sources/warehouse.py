"""Parquet tables with atomic multi-table commits.

Spark writes one table at a time, but a nightly load must become visible atomically. Every write therefore goes
to a new folder, and a numbered commit file lists the folders that make up each table. Readers use the latest
commit, so they never see the partial output of an interrupted run. Folders are immutable.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.limits import TASK_ROWS
from nightledger.model import SCHEMAS
from nightledger.runtime import create_empty_df, delete_temp_folder, write_table
from nightledger.sources.files import FileSystem, qualify_path

logger = logging.getLogger(__name__)

# Partition values as strings (e.g. 2024-02-26), since Spark's date range exceeds Python's. None is the null partition.
DayPartitions = Collection[str | None]
# Maximum number of day partitions, and therefore files, that one task writes without a shuffle.
DAYS_PER_TASK = 64


def _matches_day_partition(folder: str, days: DayPartitions) -> bool:
    return folder.endswith(
        tuple(f"/day={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days)
    )


def _has_large_day_partitions(df: DataFrame, time_col: str) -> bool:
    return (
        df.count() > TASK_ROWS.of(df)
        and df.select(F.to_date(time_col)).distinct().count() <= DAYS_PER_TASK
    )


class Warehouse:
    """The tables stored under ``root``. Supports a single writer and any number of concurrent readers.

    Jobs write the current export to the ``report`` subfolder of ``export_folder``, which defaults to ``root``. With
    ``frees_storage``, they delete their own output as soon as a commit supersedes it, so DataFrames from older
    commits become unreadable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export_folder: str | None = None,
        frees_storage: bool = False,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.export_place = f"{qualify_path(spark, export_folder or root)}/report"
        self.frees_storage = frees_storage
        self.files = FileSystem(spark, root)
        self._own_folders: set[str] = set()

    def begin(self) -> "Batch":
        """Start a new batch from the latest commit."""
        commit_files = self.files.names(f"{self.root}/_commits")
        latest_number = max(
            (int(name) for name in commit_files if name.isdigit()), default=0
        )
        state = (
            json.loads(self.files.read_text(self.commit_path(latest_number)))
            if latest_number
            else {}
        )
        return Batch(self, latest_number + 1, state)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a snapshot of a table as of the latest commit. Later commits don't affect the DataFrame."""
        return self.begin().read(table, schema)

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        return self.begin().notes

    def superseded_folders(self) -> list[str]:
        """List the folders of committed or abandoned batches that the latest commit doesn't reference.

        They can be expired once no reader uses an older commit. Folders of an in-progress batch are excluded.
        """
        batch = self.begin()
        written_folders = [
            f"{self.root}/{table}/{name}"
            for table in self.files.names(self.root)
            for name in self.files.names(f"{self.root}/{table}")
            if (match := re.fullmatch(r"(\d+)-[0-9a-f]{32}", name))
            and int(match[1]) < batch.number
        ]
        return sorted(set(written_folders) - batch.folders_in_use())

    def free_superseded(self) -> list[str]:
        """Delete and return the superseded folders created by this instance. Folders from other runs are kept."""
        expired_folders = sorted(
            self._own_folders.intersection(self.superseded_folders())
        )
        for folder in expired_folders:
            delete_temp_folder(self.spark, folder)
            self._own_folders.remove(folder)
        return expired_folders

    def new_folder(self, name: str, batch_number: int) -> str:
        """Allocate a unique output path for a batch."""
        folder = f"{self.root}/{name}/{batch_number}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def commit_path(self, batch_number: int) -> str:
        """Return the path of the commit file for a batch."""
        return f"{self.root}/_commits/{batch_number:010d}"


class Batch:
    """A set of changes published atomically on ``commit``. Until then, they are visible only to this batch.

    As a context manager, it commits on exit unless the block raises. Threads may concurrently append, or replace
    different tables. ``notes`` holds small JSON metadata values that are committed along with the tables, such as
    a stream's progress.
    """

    def __init__(self, warehouse: Warehouse, number: int, state: dict[str, Any]):
        self.spark = warehouse.spark
        self.number = number
        self.notes: dict[str, Any] = state.get("notes", {})
        self._folders: dict[str, list[str]] = state.get("folders", {})
        self._schemas: dict[str, str] = state.get("schemas", {}) | SCHEMAS
        self.warehouse = warehouse

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def has(self, table: str) -> bool:
        """Return whether the table has ever been written."""
        return table in self._folders

    def folders_in_use(self) -> set[str]:
        """Return the folders referenced by a table or by ``notes``."""
        table_folders = {
            folder.split("/day=")[0]
            for folders in self._folders.values()
            for folder in folders
        }
        return table_folders | {
            note for note in self.notes.values() if isinstance(note, str)
        }

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        days: DayPartitions | None = None,
    ) -> DataFrame:
        """Read a table. If ``days`` is given, all other day partitions are pruned.

        A table that was never written is empty, and requires a ``schema`` unless it is part of the data model.
        """
        schema = schema or self._schemas[table]
        folders = self._folders.get(table, [])
        if days is not None:
            folders = [
                folder
                for folder in folders
                if _matches_day_partition(folder, days) or "/day=" not in folder
            ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def attach(self, table: str, folder: str) -> None:
        """Register existing Parquet data with a table of the data model, in place and without copying it."""
        self._folders.setdefault(table, []).append(qualify_path(self.spark, folder))

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table and return them as read back from storage."""
        folder = self.new_folder(table)
        written_df = write_table(rows, folder)
        self._add(table, rows, [folder])
        return written_df

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return them as read back from storage."""
        written_df = self.append(table, rows)
        del self._folders[table][:-1]
        return written_df

    def write_by_day(
        self,
        table: str,
        rows: DataFrame,
        time_col: str,
        replacing: DayPartitions = (),
        source: DataFrame | None = None,
    ) -> None:
        """Append ``rows`` to a table partitioned by the date of ``time_col``, overwriting the days in ``replacing``.

        Rows are first rebalanced by day to avoid small files. That shuffle is skipped if the materialized ``source``
        of the rows shows that every task has enough rows per day.
        """
        folder = self.new_folder(table)
        dated_df = rows.withColumn("day", F.to_date(time_col))
        if source is None or not _has_large_day_partitions(source, time_col):
            dated_df = dated_df.hint("rebalance", "day")
        dated_df.write.partitionBy("day").parquet(folder, compression="zstd")
        self._folders[table] = [
            path
            for path in self._folders.get(table, [])
            if not _matches_day_partition(path, replacing)
        ]
        partition_names = [
            name
            for name in self.warehouse.files.names(folder)
            if name.startswith("day=")
        ]
        self._add(table, rows, [f"{folder}/{name}" for name in partition_names])

    def new_folder(self, name: str) -> str:
        """Allocate a unique output path for this batch."""
        return self.warehouse.new_folder(name, self.number)

    def commit(self) -> None:
        """Publish all changes. Raises ``FileExistsError`` if another batch was committed since this one began."""
        state = {
            "folders": self._folders,
            "schemas": self._schemas,
            "notes": self.notes,
        }
        self.warehouse.files.publish_text(
            self.warehouse.commit_path(self.number), json.dumps(state, indent=1)
        )
        logger.info("Committed batch %d to %s", self.number, self.warehouse.root)

    def _add(self, table: str, rows: DataFrame, folders: list[str]) -> None:
        self._folders.setdefault(table, []).extend(folders)
        if table not in SCHEMAS:
            self._schemas[table] = ", ".join(
                f"`{name}` {dtype}" for name, dtype in rows.dtypes
            )
