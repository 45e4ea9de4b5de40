"""Rebuild source files from captured raw records to test or replay a load."""

from collections.abc import Iterable
from datetime import date
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import DataFrame

from nightledger.runtime import new_scratch_path
from nightledger.sources.files import FileSystem
from nightledger.sources.landing import FILE_NAME_PARTITION_PREFIX, Feed, LandingZone


class FileReplayer:
    """Stages records partitioned by ``file_name``, without a shuffle, and moves them to the landing zone on demand.

    Files are staged in the session's checkpoint folder, which must be on the landing zone's file system.
    """

    def __init__(self, records_df: DataFrame, feed: Feed, zone: LandingZone):
        self._feed, self._zone = feed, zone
        self._folder = new_scratch_path(zone.spark, "replay")
        self._files = FileSystem(zone.spark, self._folder)
        self.write(records_df, self._folder)
        partitions = [
            entry
            for entry in self._files.names(self._folder)
            if entry.startswith(FILE_NAME_PARTITION_PREFIX)
        ]
        self._waiting = {
            unquote(partition.removeprefix(FILE_NAME_PARTITION_PREFIX)): partition
            for partition in partitions
        }

    def write(self, records_df: DataFrame, folder: str) -> None:
        """Write the records to ``folder`` as CSV, partitioned by ``file_name``."""
        output_df = records_df.select(*self._feed.columns, "file_name").toDF(
            *self._feed.header, "file_name"
        )
        output_df.write.partitionBy("file_name").options(**self._feed.options).csv(
            folder
        )

    def waiting(self) -> list[str]:
        """List the names of pending files in ascending date order, with undated files last."""
        return sorted(
            self._waiting, key=lambda name: (self._feed.date_of(name) or date.max, name)
        )

    def land(self, file_names: Iterable[str] | None = None) -> None:
        """Atomically move each named file (default: all pending files) to the landing zone."""
        for name in self.waiting() if file_names is None else file_names:
            partition = self._waiting.pop(name)
            can_use_file_name = (
                partition == FILE_NAME_PARTITION_PREFIX + name
                and fnmatchcase(name, self._feed.pattern)
            )
            relative_path = (
                name if can_use_file_name else f"{self._feed.kind}/{partition}"
            )
            self._files.move(
                f"{self._folder}/{partition}", f"{self._zone.folder}/{relative_path}"
            )
