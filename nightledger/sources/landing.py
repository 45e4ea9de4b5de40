"""Discover, read and archive the nightly files in the landing zone.

Files are matched to a feed by name, such as ``transactions_27022024.csv``. A file whose name does not identify
its feed can be placed in the feed's subfolder, as ``transactions/file_name=<percent-encoded name>``.

A delivery can also be a folder of part files, named the same way, which is treated as one logical file.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.model import ORIGIN_COLUMNS, TERMINALS, TRANSACTION_COLUMNS
from nightledger.runtime import create_empty_df, materialize
from nightledger.sources.files import FileSystem, escape_glob
from nightledger.sources.records import (
    LINE_OPTIONS,
    merge_split_boundaries,
    split_records,
    parse_fields,
)
from nightledger.sources.workbook import read_workbooks

logger = logging.getLogger(__name__)

FILE_NAME_PARTITION_PREFIX = "file_name="
ARCHIVE_SUFFIX = ".backup"
CLAIMED_FOLDER = "claimed"
_DELIVERY_PREFIX = "^[0-9a-f]{32}-"

# Semicolon-delimited CSV with a header. Embedded quotes are doubled, and whitespace is preserved.
# Unless charToEscapeQuoteEscaping is set to the escape character, Spark defaults it to NUL and drops NULs from values.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Feed:
    """The naming convention and format of one type of input file. All fields are strings, mapped by position."""

    kind: str
    prefix: str
    columns: tuple[str, ...]
    header: tuple[str, ...]
    encoding: str
    suffix: str = "csv"

    @property
    def pattern(self) -> str:
        return f"{self.prefix}*.{self.suffix}"

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    @property
    def options(self) -> dict[str, str]:
        return {**CSV_OPTIONS, "encoding": self.encoding}

    @property
    def _dated_name(self) -> str:
        return rf"{self.prefix}_(\d\d)(\d\d)(?!0000)(\d{{4}})\.{self.suffix}"

    def name_for(self, file_date: date) -> str:
        """Return the standard file name for ``file_date``."""
        return f"{self.prefix}_{file_date.day:02}{file_date.month:02}{file_date.year:04}.{self.suffix}"

    def name_of(self, uri: str) -> str:
        """Return the logical file name for ``uri``: the parent folder's name if it is a delivery, else the file's."""
        folder, file = (
            re.sub(_DELIVERY_PREFIX, "", unquote(part)) for part in uri.split("/")[-2:]
        )
        name = (
            folder
            if folder.startswith(FILE_NAME_PARTITION_PREFIX)
            or fnmatchcase(folder, self.pattern)
            else file
        )
        return (
            unquote(name.removeprefix(FILE_NAME_PARTITION_PREFIX))
            if name.startswith(FILE_NAME_PARTITION_PREFIX)
            else name
        )

    def date_of(self, file_name: str) -> date | None:
        """Parse the DDMMYYYY date in a file name. Return None if the name is nonstandard or the date is invalid."""
        match = re.fullmatch(self._dated_name, file_name, re.ASCII)
        try:
            return date(*map(int, reversed(match.groups()))) if match else None
        except ValueError:
            return None

    def file_date(self) -> Column:
        """Return an expression that parses the date from the ``file_name`` column, as ``date_of`` does."""
        name_col = F.col("file_name")
        pattern = rf"\A{self._dated_name}\z"
        return F.when(
            name_col.rlike(pattern),
            F.regexp_replace(name_col, pattern, "$3-$2-$1").try_cast("date"),
        )

    def normalize(
        self, raw_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Normalize raw rows with a ``file_name`` column to the schema that the operators expect.

        Converts empty strings to null and adds ``file_dt``. ``damage`` holds the reason a record is malformed, and
        ``raw_record`` holds its full text. Both are null for rows from non-text sources.
        """
        fields = [
            F.expr(f"nullif({column}, '') AS {column}") for column in self.columns
        ]
        origin_columns = [
            name if name in raw_df.columns else F.expr(f"string(NULL) AS {name}")
            for name in ORIGIN_COLUMNS
        ]
        return raw_df.select(
            *fields,
            "file_name",
            self.file_date().alias("file_dt"),
            *origin_columns,
            *extra_columns,
        )


TRANSACTION_FEED = Feed(
    "transactions",
    "transactions",
    TRANSACTION_COLUMNS,
    TRANSACTION_COLUMNS,
    "ISO-8859-1",
)
TERMINAL_FEED = Feed(
    "terminals", "terminals", TERMINALS.columns, TERMINALS.columns, "UTF-8"
)
BLACKLIST_FEED = Feed(
    "blacklist",
    "passport_blacklist",
    ("entry_dt", "passport"),
    ("date", "passport"),
    "UTF-8",
)
FEEDS = (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)


@dataclass(frozen=True)
class LandedFile:
    """A file in the landing zone. ``place`` is its path relative to the zone."""

    name: str
    day: date | None
    place: str
    modified: int

    @property
    def receipt(self) -> str:
        """An identifier that distinguishes this delivery from later ones with the same name."""
        return f"{self.place}@{self.modified}"


class LandingZone:
    """A folder for incoming files and an archive folder for processed files, both on the same file system.

    If ``workbooks`` is set, terminal lists and blacklists are read from ``.xlsx`` files instead of CSV exports.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_folder: str,
        workbooks: bool = False,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.archive_folder = archive_folder.rstrip("/")
        self._workbook_feeds = (TERMINAL_FEED, BLACKLIST_FEED) if workbooks else ()
        self._files = FileSystem(spark, folder)

    def files(self, feed: Feed) -> list[LandedFile]:
        """List the feed's landed files in ascending date order, with undated files last."""
        if feed in self._workbook_feeds:
            feed = replace(feed, suffix="xlsx")
        matches = [
            (entry.name, entry.name, entry.modified)
            for entry in self._files.entries(self.folder)
            if fnmatchcase(entry.name, feed.pattern)
        ]
        matches += [
            (
                unquote(entry.name.removeprefix(FILE_NAME_PARTITION_PREFIX)),
                f"{feed.kind}/{entry.name}",
                entry.modified,
            )
            for entry in self._files.entries(f"{self.folder}/{feed.kind}")
            if entry.name.startswith(FILE_NAME_PARTITION_PREFIX)
        ]
        landed_files = [
            LandedFile(name, feed.date_of(name), relative_path, mtime)
            for name, relative_path, mtime in matches
        ]
        return sorted(landed_files, key=lambda file: (file.day or date.max, file.name))

    def nights(self) -> list[date]:
        """List the business dates pending load, oldest first. Dates come from the terminal list files."""
        return [file.day for file in self.files(TERMINAL_FEED) if file.day]

    def read(self, feed: Feed, files: Sequence[LandedFile] | None = None) -> DataFrame:
        """Read ``files`` (default: all of the feed's files) into the schema described by ``Feed.normalize``.

        Files are parsed eagerly, in parallel across input splits, and materialized in the checkpoint folder so
        that reusing the result does not parse them again.
        """
        selected_files = self.files(feed) if files is None else files
        if not selected_files:
            return feed.normalize(
                create_empty_df(self.spark, f"{feed.schema}, file_name string")
            )
        paths = [escape_glob(f"{self.folder}/{file.place}") for file in selected_files]
        if feed in self._workbook_feeds:
            raw_df = read_workbooks(
                self.spark, paths, feed.kind, feed.columns, times=["entry_dt"]
            )
            return replace(feed, suffix="xlsx").normalize(materialize(raw_df))
        return self._read_text(feed, paths)

    def stream(self, feed: Feed) -> DataFrame:
        """Stream the same rows as ``read`` from text files. Files are tracked by path and never skipped due to age."""
        return self._stream(
            feed, f"{{{feed.pattern},{feed.kind}/{FILE_NAME_PARTITION_PREFIX}*}}"
        )

    def claim(self, feed: Feed) -> DataFrame:
        """Move the feed's landed files to the claimed folder and return a stream of all claimed files.

        Each delivery gets a unique path, so the stream treats a reused file name as a new file.
        """
        for file in self.files(feed):
            claimed_path = f"{CLAIMED_FOLDER}/{feed.kind}/{uuid.uuid4().hex}-{file.place.rpartition('/')[2]}"
            self._files.move(
                f"{self.folder}/{file.place}", f"{self.folder}/{claimed_path}"
            )
        return self._stream(feed, f"{CLAIMED_FOLDER}/{feed.kind}/*")

    def archive_claimed(self, feed: Feed) -> None:
        """Archive the claimed files under their original names."""
        claimed_folder = f"{self.folder}/{CLAIMED_FOLDER}/{feed.kind}"
        for entry in sorted(
            self._files.entries(claimed_folder), key=lambda entry: entry.modified
        ):
            name = re.sub(_DELIVERY_PREFIX, "", entry.name)
            relative_path = (
                f"{feed.kind}/{name}"
                if name.startswith(FILE_NAME_PARTITION_PREFIX)
                else name
            )
            self._files.move(
                f"{claimed_folder}/{entry.name}",
                self._free_path(f"{self.archive_folder}/{relative_path}"),
            )
            logger.info("Archived %s", name)

    def archive(self, files: Iterable[LandedFile]) -> None:
        """Move files to the archive as ``<name>.backup``, adding a number before the suffix on a name collision."""
        for file in files:
            self._files.move(
                f"{self.folder}/{file.place}",
                self._free_path(f"{self.archive_folder}/{file.place}"),
            )
            logger.info("Archived %s", file.name)

    def _free_path(self, stem: str) -> str:
        candidates = (
            f"{stem}.{index}{ARCHIVE_SUFFIX}" if index else stem + ARCHIVE_SUFFIX
            for index in count()
        )
        return next(path for path in candidates if not self._files.exists(path))

    def _read_text(self, feed: Feed, paths: list[str]) -> DataFrame:
        is_boundary = F.isnotnull("split_start")
        boundary_columns = ("path", "split_start", "record")
        fragments_df = split_records(
            self.spark.read.options(**LINE_OPTIONS).text(paths),
            len(feed.columns),
            feed.name_of,
        )
        staged_df = materialize(
            _parse_records(fragments_df, feed, boundary_columns).withColumn(
                "record", F.when(is_boundary, F.col("record"))
            )
        )
        records_df = staged_df.filter(~is_boundary).drop(*boundary_columns)
        boundaries_df = staged_df.filter(is_boundary)
        if boundaries_df.isEmpty():
            return records_df
        return records_df.union(
            materialize(
                _parse_records(
                    merge_split_boundaries(boundaries_df, len(feed.columns)), feed
                )
            )
        )

    def _stream(self, feed: Feed, pattern: str) -> DataFrame:
        reader = self._unsplitting.readStream.options(
            **LINE_OPTIONS, recursiveFileLookup="true", maxFileAge="36500d"
        )
        lines_df = reader.text(f"{escape_glob(self.folder)}/{pattern}")
        return _parse_records(
            split_records(lines_df, len(feed.columns), feed.name_of), feed
        )

    @cached_property
    def _unsplitting(self) -> SparkSession:
        """A session that reads each file as a single split, since streams cannot merge split boundaries."""
        session = self.spark.newSession()
        for config_key in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.files.openCostInBytes",
        ):
            session.conf.set(config_key, str(1 << 42))
        return session


def get_file_dates(landed_df: DataFrame) -> list[date]:
    """Return the distinct non-null file dates in ``landed_df``, oldest first (at most one per calendar day)."""
    return sorted(
        file_date
        for (file_date,) in landed_df.select("file_dt").distinct().collect()
        if file_date
    )


def _parse_records(
    records_df: DataFrame, feed: Feed, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return feed.normalize(
        parse_fields(records_df, feed.columns, feed.encoding), extra_columns
    )
