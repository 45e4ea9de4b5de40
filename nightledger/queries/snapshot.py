"""Read a snapshot of the warehouse, bank source tables and raw landing records, each stored as ``<table>.parquet``."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    ENTITIES,
    WATERMARKS_TABLE,
    SCHEMAS,
    TRANSACTIONS_TABLE,
    Entity,
)
from nightledger.operators import events, rules
from nightledger.operators.blacklist import parse_blacklist
from nightledger.operators.ordered import Offsets
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.skew import Profile
from nightledger.operators.transactions import profile_transactions
from nightledger.plans.setup import create_warehouse
from nightledger.runtime import run_concurrently, new_scratch_path
from nightledger.sources.bank import ParquetBankSource
from nightledger.sources.landing import BLACKLIST_FEED, Feed, LandingZone
from nightledger.sources.replay import FileReplayer
from nightledger.sources.warehouse import Warehouse

# Default business dates: the last date loaded into the warehouse, and the as-of date of the bank's tables.
LAST_LOADED_DATE = date(2024, 2, 26)
CURRENT_BUSINESS_DATE = date(2024, 3, 2)

CARDHOLDER_ENTITIES = (CARDS, ACCOUNTS, CLIENTS)

_STORED_TABLES = (
    *(entity.history_table for entity in ENTITIES),
    TRANSACTIONS_TABLE,
    WATERMARKS_TABLE,
)


class Snapshot:
    """Reads the tables in ``folder`` and initializes warehouses and landing zones from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.bank = ParquetBankSource(self.folder)

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from the data model."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    @cached_property
    def facts(self) -> DataFrame:
        return self.table(TRANSACTIONS_TABLE)

    @cached_property
    def profile(self) -> Profile:
        return profile_transactions(self.facts)

    def histories(
        self, entities: Iterable[Entity] = ENTITIES
    ) -> dict[Entity, DataFrame]:
        return {entity: self.table(entity.history_table) for entity in entities}

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records with their source file names."""
        return self.spark.read.schema(f"{feed.schema}, file_name string").parquet(
            self._path(f"landing_{feed.kind}")
        )

    def landed(self, feed: Feed) -> DataFrame:
        """Return a feed's records, normalized as if read from a landing zone."""
        return feed.normalize(self.records(feed))

    @cached_property
    def blacklist(self) -> DataFrame:
        """The valid entries from all landed blacklist files."""
        return parse_blacklist(self.landed(BLACKLIST_FEED))

    def resolver(
        self,
        entities: Iterable[Entity] = ENTITIES,
        blacklist: bool = False,
        repeated_use: bool = False,
        left_out: Sequence[str] = (),
    ) -> DimensionResolver:
        """Create a dimension resolver over the history tables of ``entities``, optionally including the blacklist."""
        return DimensionResolver(
            self.histories(entities),
            self.blacklist if blacklist else None,
            repeated_use,
            left_out,
        )

    def resolved(
        self,
        entities: Iterable[Entity] = ENTITIES,
        blacklist: bool = False,
        left_out: Sequence[str] = (),
    ) -> DataFrame:
        """Deduplicate the stored transactions and enrich them with point-in-time joins to ``entities``."""
        return self.resolver(entities, blacklist, left_out=left_out).resolve_distinct(
            self.facts, self.profile
        )

    def neighboured(
        self,
        offsets: Offsets,
        entities: Iterable[Entity] = ENTITIES,
        blacklist: bool = False,
    ) -> DataFrame:
        """Return the resolved transactions with per-client lag/lead columns."""
        return rules.with_neighbours(
            self.resolved(entities, blacklist), offsets, self.profile.row_count
        )

    def classified(self, business_date: date) -> DataFrame:
        """Return the deduplicated stored transactions with the fraud rule assigned by the corrected report, or null."""
        return events.classify(
            self.resolved(blacklist=True), business_date, self.profile.row_count
        )

    def empty_warehouse(self, frees_storage: bool = False) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return Warehouse(
            self.spark,
            new_scratch_path(self.spark, "warehouse"),
            frees_storage=frees_storage,
        )

    def warehouse(self, frees_storage: bool = False) -> Warehouse:
        """Create a warehouse that references the snapshot's history, fact and watermark tables without copying them."""
        table_paths = {table: self._path(table) for table in _STORED_TABLES}
        return create_warehouse(self.empty_warehouse(frees_storage), table_paths)

    def copied_warehouse(self) -> Warehouse:
        """Create a warehouse with copies of the history, fact and watermark tables, deleted once superseded."""
        with self.empty_warehouse(frees_storage=True).begin() as batch:
            run_concurrently(
                self.spark,
                *[
                    partial(batch.append, table, self.table(table))
                    for table in _STORED_TABLES
                ],
            )
        return batch.warehouse

    def landing_zone(self, *feeds: Feed) -> LandingZone:
        """Create a landing zone populated with all files from ``feeds``."""
        root = new_scratch_path(self.spark, "files")
        landing_zone = LandingZone(self.spark, f"{root}/landing", f"{root}/archive")
        for replayer in run_concurrently(
            self.spark,
            *[
                partial(FileReplayer, self.records(feed), feed, landing_zone)
                for feed in feeds
            ],
        ):
            replayer.land()
        return landing_zone

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` to a table in a new warehouse and return the stored rows."""
        with self.empty_warehouse().begin() as batch:
            return batch.append(table, df)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def with_end_as_date(history_df: DataFrame) -> DataFrame:
    """Cast ``effective_to_dt`` to a date, since many tools can't represent timestamps in the year 5999."""
    return history_df.withColumn(
        "effective_to_dt", history_df["effective_to_dt"].cast("date")
    )
