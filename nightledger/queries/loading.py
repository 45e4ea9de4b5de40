"""Individual load steps used by the jobs, in their classic and corrected variants."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.times import format_timestamp
from nightledger.model import (
    ACCOUNTS,
    BANK_ENTITIES,
    CARDS,
    CLIENTS,
    WATERMARKS_TABLE,
    TERMINALS,
    Entity,
)
from nightledger.operators import terminal_lists, transactions
from nightledger.plans import loads
from nightledger.queries.snapshot import (
    CURRENT_BUSINESS_DATE,
    Snapshot,
    with_end_as_date,
)
from nightledger.runtime import run_concurrently, union_all
from nightledger.sources.bank import BankSource
from nightledger.sources.landing import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    get_file_dates,
)
from nightledger.sources.warehouse import Batch


def extract_increments(
    spark: SparkSession, folder: str, bank: BankSource | None = None
) -> DataFrame:
    """Stage the clients, accounts and cards changed since their watermarks, from the snapshot or another ``bank``."""
    snapshot = Snapshot(spark, folder)
    parent_keys = {
        CLIENTS: "CAST(NULL AS string)",
        ACCOUNTS: "client",
        CARDS: "account_num",
    }
    with snapshot.warehouse().begin() as batch:
        tasks = [
            partial(loads.stage_increment, batch, bank or snapshot.bank, entity)
            for entity in parent_keys
        ]
        staged_dfs = run_concurrently(spark, *tasks)
    return union_all(
        with_end_as_date(df).selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key} AS entity_key",
            f"{parent_keys[entity]} AS parent_key",
            "effective_from_dt",
            "effective_to_dt",
            "change_dt",
        )
        for entity, df in zip(parent_keys, staged_dfs, strict=True)
    )


def key_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all keys from the bank's tables and the latest terminal list for delete detection."""
    snapshot = Snapshot(spark, folder)
    terminal_lists_df = snapshot.landed(TERMINAL_FEED)
    sources = {entity: snapshot.bank.read(spark, entity) for entity in BANK_ENTITIES}
    sources[TERMINALS] = terminal_lists_df.filter(
        F.col("file_dt") == terminal_lists_df.agg(F.max("file_dt")).scalar()
    )
    with snapshot.empty_warehouse().begin() as batch:
        tasks = [
            partial(loads.stage_keys, batch, df, entity)
            for entity, df in sources.items()
        ]
        staged_dfs = run_concurrently(spark, *tasks)
    return union_all(
        keys_df.selectExpr(f"'{entity.name}' AS entity", f"{entity.key} AS entity_key")
        for entity, keys_df in zip(sources, staged_dfs, strict=True)
    )


def load_clients_history(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Return the client history after the classic load: append and close versions, then tombstone unstaged keys."""
    return _load_history(Snapshot(spark, folder), CLIENTS, business_date)


def load_accounts_history(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Return the account history after the classic load, which overwrites the versions it closes."""
    return _load_history(Snapshot(spark, folder), ACCOUNTS, business_date)


def load_cards_history(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Return the card history after the classic load. Card numbers that collide after trimming are quarantined."""
    return _load_history(Snapshot(spark, folder), CARDS, business_date)


def load_terminals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminal history after the classic load of each dated terminal list, oldest first."""
    snapshot = Snapshot(spark, folder)
    with snapshot.warehouse().begin() as batch:
        return with_end_as_date(_load_terminals(snapshot, batch))


def advance_marks(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Run the four classic loads and return each entity's old and new watermarks as strings."""
    snapshot = Snapshot(spark, folder)
    with snapshot.warehouse().begin() as batch:
        run_concurrently(
            spark,
            partial(_load_terminals, snapshot, batch),
            *[
                partial(loads.load_history, batch, snapshot.bank, entity, business_date)
                for entity in BANK_ENTITIES
            ],
        )
        new_watermarks_df = loads.advance_watermarks(batch)
    watermark = format_timestamp(F.col("last_update_dt"))
    old_watermarks_df = snapshot.table(WATERMARKS_TABLE).select(
        "entity", watermark.alias("old_mark")
    )
    return old_watermarks_df.join(
        new_watermarks_df.select("entity", watermark.alias("new_mark")), "entity"
    )


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid rows from all transaction files to the fact table and return the appended rows."""
    snapshot = Snapshot(spark, folder)
    raw_df = snapshot.landing_zone(TRANSACTION_FEED).read(TRANSACTION_FEED)
    with snapshot.warehouse().begin() as batch:
        return loads.append_transactions(batch, raw_df).drop("file_name")


def load_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid entries from all blacklist files to the blacklist table and return the appended entries."""
    snapshot = Snapshot(spark, folder)
    raw_df = snapshot.landing_zone(BLACKLIST_FEED).read(BLACKLIST_FEED)
    with snapshot.empty_warehouse().begin() as batch:
        return loads.append_blacklist(batch, raw_df).drop("file_name")


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landed transactions with a malformed timestamp or amount; return their raw text and reject reason."""
    snapshot = Snapshot(spark, folder)
    rejected_df = transactions.get_rejected_transactions(
        snapshot.landed(TRANSACTION_FEED)
    )
    with snapshot.empty_warehouse().begin() as batch:
        return loads.quarantine(batch, TRANSACTION_FEED.kind, rejected_df).drop(
            "raw_record"
        )


def sync_clients_history(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Return the client history after the corrected load, which tombstones only clients deleted from the source."""
    return _sync_history(Snapshot(spark, folder), CLIENTS, business_date)


def sync_accounts_history(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Return the account history after the corrected load, which preserves previous owners and contract dates."""
    return _sync_history(Snapshot(spark, folder), ACCOUNTS, business_date)


def sync_cards_history(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Return the card history after the corrected load, where padding causes no duplicate cards or false deletes."""
    return _sync_history(Snapshot(spark, folder), CARDS, business_date)


def resync_clients_history(
    spark: SparkSession, folder: str, business_date: date = CURRENT_BUSINESS_DATE
) -> DataFrame:
    """Return the client history after the corrected load and a full reconciliation with the source.

    The reconciliation captures changes made without updating the source timestamp.
    """
    snapshot = Snapshot(spark, folder)
    with snapshot.warehouse().begin() as batch:
        loads.sync_history(batch, snapshot.bank, CLIENTS, business_date)
        loads.advance_watermarks_from_staging(batch, [CLIENTS])
        return with_end_as_date(
            loads.resync_history(batch, snapshot.bank, CLIENTS, business_date)
        )


def sync_terminals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminal history after the corrected load, which compares each dated list with current versions."""
    snapshot = Snapshot(spark, folder)
    landing_zone = snapshot.landing_zone(TERMINAL_FEED)
    with snapshot.warehouse().begin() as batch:
        history_df = loads.sync_terminals(
            batch, landing_zone.read(TERMINAL_FEED), landing_zone.nights()
        )
        loads.advance_watermarks_from_staging(batch, [TERMINALS])
    return with_end_as_date(history_df)


def backfill_terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the terminal history, including closed versions, using only the dated terminal lists."""
    snapshot = Snapshot(spark, folder)
    terminal_lists_df = snapshot.landed(TERMINAL_FEED)
    history_df = snapshot.store(
        TERMINALS.history_table,
        terminal_lists.backfill_history(
            terminal_lists_df, get_file_dates(terminal_lists_df)
        ),
    )
    return (
        with_end_as_date(history_df)
        .withColumn("effective_from_dt", F.to_date("effective_from_dt"))
        .drop("dlt_flg")
    )


def terminal_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminals added, changed or removed between consecutive nightly lists."""
    terminal_lists_df = Snapshot(spark, folder).landed(TERMINAL_FEED)
    return terminal_lists.daily_changes(
        terminal_lists_df, get_file_dates(terminal_lists_df)
    )


def merge_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed transactions into the fact table, deduplicating by ID, and return the inserted rows."""
    snapshot = Snapshot(spark, folder)
    with snapshot.warehouse().begin() as batch:
        return loads.merge_transactions(batch, snapshot.landed(TRANSACTION_FEED)).drop(
            "file_name"
        )


def merge_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed blacklist files into a table with one row per passport, and return it."""
    snapshot = Snapshot(spark, folder)
    with snapshot.empty_warehouse().begin() as batch:
        return loads.merge_blacklist(batch, snapshot.landed(BLACKLIST_FEED))


def _load_history(snapshot: Snapshot, entity: Entity, business_date: date) -> DataFrame:
    with snapshot.warehouse().begin() as batch:
        return with_end_as_date(
            loads.load_history(batch, snapshot.bank, entity, business_date)
        )


def _load_terminals(snapshot: Snapshot, batch: Batch) -> DataFrame:
    landing_zone = snapshot.landing_zone(TERMINAL_FEED)
    return loads.load_terminals(
        batch, landing_zone.read(TERMINAL_FEED), landing_zone.nights()
    )


def _sync_history(snapshot: Snapshot, entity: Entity, business_date: date) -> DataFrame:
    with snapshot.warehouse().begin() as batch:
        history_df = loads.sync_history(batch, snapshot.bank, entity, business_date)
        loads.advance_watermarks_from_staging(batch, [entity])
    return with_end_as_date(history_df)
