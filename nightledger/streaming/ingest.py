"""Streaming ingestion of transactions and terminal snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.model import TERMINALS, TRANSACTION_COLUMNS, TRANSACTIONS_TABLE
from nightledger.operators.skew import Lookup
from nightledger.operators.transactions import (
    parse_transactions,
    get_new_rows,
    prefilter_by_ids,
)
from nightledger.plans import loads
from nightledger.sources.landing import TRANSACTION_FEED, LandingZone, get_file_dates
from nightledger.sources.warehouse import Batch, Warehouse
from nightledger.streaming.runner import run_available_now

UNSEEN_TABLE = "unseen_transactions"


def load_transactions(warehouse: Warehouse, zone: LandingZone) -> None:
    """Append each new transaction file to the fact table exactly once, then archive the files.

    Files are claimed before the stream reads them, so a file redelivered under the same name is loaded again.
    The stream ends only after committing all claimed files, so all of them can be archived, including empty ones.
    """
    loads.recover_last_commit(warehouse, zone)
    run_available_now(
        zone.claim(TRANSACTION_FEED),
        warehouse,
        "load_transactions",
        loads.append_transactions,
    )
    zone.archive_claimed(TRANSACTION_FEED)


def deduplicate_stream(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the distinct rows of a transaction stream that aren't in the fact table, and return the resulting table."""
    schema = warehouse.read(TRANSACTIONS_TABLE).select(*TRANSACTION_COLUMNS).schema

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        id_lookup = Lookup.stored(batch_df.select("tran_id").distinct(), "tran_id")
        existing_df = batch.read(TRANSACTIONS_TABLE, schema).union(
            batch.read(UNSEEN_TABLE, schema)
        )
        parsed_df = parse_transactions(batch_df)
        batch.append(
            UNSEEN_TABLE,
            get_new_rows(
                parsed_df,
                prefilter_by_ids(
                    _filter_to_time_range(parsed_df, existing_df), id_lookup
                ),
            ),
        )

    run_available_now(landed, warehouse, "drop_resent", process_batch)
    return warehouse.read(UNSEEN_TABLE, schema)


def sync_terminals(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply a stream of full terminal snapshots, expected oldest first, and return the history table.

    Snapshots in the same micro-batch count as separate nightly loads. One arriving after a newer one is quarantined.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        if file_dates := get_file_dates(batch_df):
            loads.sync_terminals(batch, batch_df, file_dates)
            loads.advance_watermarks_from_staging(batch, [TERMINALS])

    run_available_now(landed, warehouse, "sync_terminals", process_batch)
    return warehouse.read(TERMINALS.history_table)


def _filter_to_time_range(parsed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep existing rows whose timestamp is null or in ``parsed_df``'s range. Pushdown skips other days' files."""
    time_col = F.col("trans_date")
    bounds = parsed_df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    return existing_df.filter(
        time_col.isNull()
        | time_col.between(*[F.lit(bound).cast("timestamp_ntz") for bound in bounds])
    )
