"""Load steps that make up the jobs. Each step reads and writes the tables of one uncommitted warehouse batch."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.model import (
    BLACKLIST_TABLE,
    ENTITIES,
    EVENTS_TABLE,
    WATERMARKS_TABLE,
    REPORT_TABLE,
    TERMINALS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS_TABLE,
    Entity,
)
from nightledger.operators import (
    blacklist,
    classic_history,
    history_sync,
    increments,
    terminal_lists,
    transactions,
)
from nightledger.operators.skew import Lookup
from nightledger.plans.housekeeping import EXPORT_NOTE, tidy_up
from nightledger.runtime import materialize, run_concurrently
from nightledger.sources.bank import BankSource
from nightledger.sources.export import write_export
from nightledger.sources.landing import FEEDS, LandedFile, LandingZone
from nightledger.sources.warehouse import Batch, Warehouse

PASSPORTS_TABLE = "blacklisted_passports"
LISTINGS_TABLE = "blacklist_listings"
CONSUMED_FILES_METADATA_KEY = "consumed_files"
LATEST_TERMINAL_LIST_METADATA_KEY = "newest_terminal_list"

_PASSPORTS_SCHEMA = "passport_num string, entry_dt timestamp_ntz, first_file_dt date, last_file_dt date, files bigint"
_LISTINGS_SCHEMA = "passport_num string, file_name string"


def histories(
    batch: Batch, entities: Iterable[Entity] = ENTITIES
) -> dict[Entity, DataFrame]:
    """Read each entity's history table from the batch."""
    return {entity: batch.read(entity.history_table) for entity in entities}


def quarantine(batch: Batch, source: str, rejected: DataFrame) -> DataFrame:
    """Append rejected rows to the source's quarantine table, so they are retained without failing the nightly run."""
    return batch.append(f"quarantine_{source}", rejected)


def append_transactions(batch: Batch, landed: DataFrame) -> DataFrame:
    """Append all valid landed transactions to the fact table, including duplicates, and return them."""
    appended, _ = _append_or_quarantine(batch, landed)
    return appended


def append_transactions_with_status(batch: Batch, landed: DataFrame) -> DataFrame:
    """Append and quarantine like ``append_transactions``, and return every record with its load ``status``.

    The status is 'loaded', 'malformed' for an invalid timestamp or amount, or otherwise the rejection reason.
    For rejected records, the ID is the only transaction column populated. Raises ``RuntimeError`` before
    anything is committed if a file's stored row count differs from its input record count.
    """
    appended, rejected = _append_or_quarantine(batch, landed)
    status_expr = (
        "if(reason IN ('time', 'amount', 'both'), 'malformed', reason) AS status"
    )
    statuses = appended.selectExpr(
        "file_name", "'loaded' AS status", *TRANSACTION_COLUMNS
    ).unionByName(
        rejected.selectExpr("file_name", status_expr, "tran_id"),
        allowMissingColumns=True,
    )
    count_deltas = landed.selectExpr("file_name", "1 AS owed").union(
        statuses.selectExpr("file_name", "-1")
    )
    if (
        mismatches := count_deltas.groupBy("file_name")
        .agg(F.sum("owed").alias("owed"))
        .filter("owed != 0")
        .collect()
    ):
        raise RuntimeError(
            f"Records that are neither appended nor quarantined, by file: {dict(mismatches)}"
        )
    return statuses


def merge_transactions(batch: Batch, landed: DataFrame) -> DataFrame:
    """Insert and return the landed transactions whose ID isn't stored yet. Existing rows aren't rewritten."""
    new_rows = transactions.get_new_transactions(
        transactions.parse_transactions(landed), batch.read(TRANSACTIONS_TABLE)
    )
    inserted, _ = run_concurrently(
        batch.spark,
        lambda: batch.append(TRANSACTIONS_TABLE, new_rows),
        lambda: quarantine(
            batch,
            "transactions",
            transactions.get_rejected_transactions(landed, need_id=True),
        ),
    )
    return inserted


def append_blacklist(batch: Batch, landed: DataFrame) -> DataFrame:
    """Append all valid landed entries to the blacklist, including duplicates, and return them."""
    appended, _ = run_concurrently(
        batch.spark,
        lambda: batch.append(BLACKLIST_TABLE, blacklist.parse_blacklist(landed)),
        lambda: quarantine(batch, "blacklist", blacklist.get_blacklist_rejects(landed)),
    )
    return appended


def merge_blacklist(batch: Batch, landed: DataFrame) -> DataFrame:
    """Upsert the landed entries into the passports table (one row per passport), and return that table."""
    entries = blacklist.parse_blacklist(landed)
    new_listings, _ = run_concurrently(
        batch.spark,
        lambda: batch.append(
            LISTINGS_TABLE,
            blacklist.find_new_listings(
                entries, batch.read(LISTINGS_TABLE, _LISTINGS_SCHEMA)
            ),
        ),
        lambda: quarantine(batch, "blacklist", blacklist.get_blacklist_rejects(landed)),
    )
    passports = batch.read(PASSPORTS_TABLE, _PASSPORTS_SCHEMA)
    return batch.replace(
        PASSPORTS_TABLE, blacklist.upsert_passports(passports, entries, new_listings)
    )


def stage_increment(batch: Batch, bank: BankSource, entity: Entity) -> DataFrame:
    """Overwrite an entity's staging table with the source rows that changed after its watermark."""
    watermark = increments.read_watermark(batch.read(WATERMARKS_TABLE), entity)
    increment = increments.extract_increment(
        bank.read(batch.spark, entity), entity, watermark
    )
    return batch.replace(f"stg_{entity.name}", increment)


def stage_keys(batch: Batch, source: DataFrame, entity: Entity) -> DataFrame:
    """Overwrite an entity's key snapshot with all keys from its bank table or terminal list."""
    return batch.replace(
        f"stg_{entity.name}_keys", increments.extract_key_snapshot(source, entity)
    )


def load_history(
    batch: Batch, bank: BankSource, entity: Entity, business_date: date
) -> DataFrame:
    """Run the classic load for clients, accounts or cards, and return the updated history."""
    increment, _ = _stage_bank_table(batch, bank, entity)
    loaded = classic_history.load_increment(
        batch.read(entity.history_table), increment, entity, business_date
    )
    history, _ = run_concurrently(
        batch.spark,
        lambda: batch.replace(entity.history_table, loaded),
        lambda: quarantine(
            batch, entity.name, classic_history.conflicting_rows(increment, entity)
        ),
    )
    return history


def load_terminals(
    batch: Batch, landed: DataFrame, file_dates: Sequence[date]
) -> DataFrame:
    """Run the classic load on the terminal lists for ``file_dates`` in order, and return the updated history."""
    return _merge_terminal_lists(
        batch, landed, file_dates, classic_history.load_terminal_lists
    )


def advance_watermarks(batch: Batch) -> DataFrame:
    """Update the watermarks from the four history tables, as the classic load does, and return them."""
    return batch.replace(
        WATERMARKS_TABLE,
        increments.compute_watermarks_from_histories(
            batch.read(WATERMARKS_TABLE), histories(batch)
        ),
    )


def sync_history(
    batch: Batch, bank: BankSource, entity: Entity, business_date: date
) -> DataFrame:
    """Run the corrected load for clients, accounts or cards, and return the updated history."""
    increment, keys = _stage_bank_table(batch, bank, entity)
    history = batch.read(entity.history_table)
    keys = increments.conform_to_warehouse_schema(keys, entity)
    synced = history_sync.sync_increment(
        history, increment, keys, entity, business_date
    )
    return batch.replace(entity.history_table, synced)


def resync_history(
    batch: Batch, bank: BankSource, entity: Entity, business_date: date
) -> DataFrame:
    """Reconcile a full bank table with its history, load changes the watermarks missed, and return the history."""
    history = batch.read(entity.history_table)
    full_extract = batch.replace(
        f"stg_{entity.name}_whole",
        increments.conform_to_warehouse_schema(bank.read(batch.spark, entity), entity),
    )
    missed_changes = history_sync.find_missed_changes(
        history, full_extract, entity, business_date
    )
    synced = history_sync.sync_increment(
        history, missed_changes, full_extract, entity, business_date
    )
    return batch.replace(entity.history_table, synced)


def sync_terminals(
    batch: Batch, landed: DataFrame, file_dates: Sequence[date]
) -> DataFrame:
    """Run the corrected load on the terminal lists for ``file_dates``, and return the updated history.

    Lists older than the latest applied list are quarantined, because loading them would erase newer versions.
    """
    latest_date = get_latest_terminal_list_date(batch)
    if stale_dates := [
        file_date for file_date in file_dates if file_date < latest_date
    ]:
        quarantine(
            batch,
            TERMINALS.name,
            terminal_lists.reject_stale(
                landed.filter(F.col("file_dt").isin(stale_dates))
            ),
        )
    batch.notes[LATEST_TERMINAL_LIST_METADATA_KEY] = max(
        [latest_date, *file_dates]
    ).isoformat()
    dates_to_load = [file_date for file_date in file_dates if file_date >= latest_date]
    return _merge_terminal_lists(
        batch, landed, dates_to_load, history_sync.sync_terminal_lists
    )


def get_latest_terminal_list_date(batch: Batch) -> date:
    """Return the date of the latest terminal list applied by the corrected load, or ``date.min`` if there is none."""
    return date.fromisoformat(
        batch.notes.get(LATEST_TERMINAL_LIST_METADATA_KEY, date.min.isoformat())
    )


def get_staged_change_times(batch: Batch, entity: Entity) -> DataFrame:
    """Return the change time of each row staged by an entity's corrected load, excluding null keys."""
    staged = batch.read(f"stg_{entity.name}").dropna(subset=entity.key)
    return staged.select("file_dt" if entity is TERMINALS else "change_dt")


def advance_watermarks_from_staging(
    batch: Batch, entities: Iterable[Entity]
) -> DataFrame:
    """Advance the watermarks of ``entities`` to the latest staged change. Call this after their corrected loads."""
    change_times = {
        entity: get_staged_change_times(batch, entity) for entity in entities
    }
    return batch.replace(
        WATERMARKS_TABLE,
        increments.compute_watermarks_from_changes(
            batch.read(WATERMARKS_TABLE), change_times
        ),
    )


def append_report(
    batch: Batch, report_rows: DataFrame, business_date: date
) -> DataFrame:
    """Append the rows for one business date to the classic report, and return them."""
    return batch.append(
        REPORT_TABLE, report_rows.withColumn("business_dt", F.lit(business_date))
    ).drop("business_dt")


def stage_unreported_hits(batch: Batch, hits: DataFrame) -> DataFrame:
    """Materialize and return the ``hits`` whose transaction isn't in the corrected report yet."""
    hits_lookup = Lookup.stored(hits, "tran_id")
    if not batch.has(EVENTS_TABLE):
        return hits_lookup.rows
    reported_ids = transactions.prefilter_by_ids(
        batch.read(EVENTS_TABLE).select("tran_id"), hits_lookup
    )
    return materialize(hits_lookup.rows.join(reported_ids, "tran_id", "left_anti"))


def append_events(batch: Batch, events: DataFrame, business_date: date) -> DataFrame:
    """Append events to the corrected report, and return them."""
    return batch.append(
        EVENTS_TABLE, events.withColumn("business_dt", F.lit(business_date))
    ).drop("business_dt")


def export_report(batch: Batch, table: str) -> None:
    """Export a full report. After the batch commits, ``tidy_up`` replaces the previous export with this one."""
    batch.notes[EXPORT_NOTE] = batch.new_folder(EXPORT_NOTE)
    write_export(batch.read(table), batch.notes[EXPORT_NOTE])


def commit_and_archive(
    batch: Batch, landing_zone: LandingZone, consumed_files: Sequence[LandedFile]
) -> None:
    """Record the consumed files, commit, then archive them. Archiving last means a failed run never loses its input."""
    batch.notes[CONSUMED_FILES_METADATA_KEY] = [file.receipt for file in consumed_files]
    batch.commit()
    tidy_up(batch.warehouse)
    landing_zone.archive(consumed_files)


def recover_last_commit(warehouse: Warehouse, landing_zone: LandingZone) -> None:
    """Finish a run that was interrupted after its commit: clean up and archive the files already loaded."""
    tidy_up(warehouse)
    consumed_receipts = set(warehouse.notes().get(CONSUMED_FILES_METADATA_KEY, ()))
    if consumed_receipts:
        landing_zone.archive(
            [
                file
                for feed in FEEDS
                for file in landing_zone.files(feed)
                if file.receipt in consumed_receipts
            ]
        )


def _append_or_quarantine(batch: Batch, landed: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        batch.spark,
        lambda: batch.append(
            TRANSACTIONS_TABLE, transactions.parse_transactions(landed)
        ),
        lambda: quarantine(
            batch, "transactions", transactions.get_rejected_transactions(landed)
        ),
    )


def _stage_bank_table(
    batch: Batch, bank: BankSource, entity: Entity
) -> list[DataFrame]:
    return run_concurrently(
        batch.spark,
        lambda: stage_increment(batch, bank, entity),
        lambda: stage_keys(batch, bank.read(batch.spark, entity), entity),
    )


def _merge_terminal_lists(
    batch: Batch,
    landed: DataFrame,
    file_dates: Sequence[date],
    merge_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Stage the lists for ``file_dates``, apply them to the history with ``merge_fn``, and quarantine rejected rows."""
    selected = landed.filter(F.col("file_dt").isin(list(file_dates)))
    listings = batch.replace("stg_terminals", terminal_lists.listings(selected))
    history, *_ = run_concurrently(
        batch.spark,
        lambda: batch.replace(
            TERMINALS.history_table,
            merge_fn(batch.read(TERMINALS.history_table), listings, file_dates),
        ),
        lambda: quarantine(
            batch, TERMINALS.name, terminal_lists.reject_terminals(selected, listings)
        ),
        lambda: stage_keys(
            batch,
            listings.filter(F.col("file_dt").isin(list(file_dates[-1:]))),
            TERMINALS,
        ),
    )
    return history
