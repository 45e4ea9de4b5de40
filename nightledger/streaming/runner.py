"""Streaming writes to the warehouse with exactly-once semantics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from nightledger.runtime import passing_folder
from nightledger.sources.warehouse import Batch, Warehouse

logger = logging.getLogger(__name__)

MicroBatchHandler = Callable[[Batch, DataFrame], object]


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    handler: MicroBatchHandler,
) -> None:
    """Process all new data in ``stream_df`` with ``handler``, committing once per micro-batch, then stop.

    The next run with the same ``stream_name`` resumes from the checkpoint.
    """
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch_idempotently(
                warehouse, stream_name, handler, batch_df, batch_id
            )
        )
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batch_idempotently(
    warehouse: Warehouse,
    stream_name: str,
    handler: MicroBatchHandler,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Apply a micro-batch unless it is already committed, since Spark replays the last one after a crash.

    The rows are staged as Parquet while the handler runs. This parses the source files only once, however often
    the handler reads them, and lets it run in the job's own session, with AQE and accurate size statistics.
    """
    batch = warehouse.begin()
    progress_key = f"stream:{stream_name}"
    if batch_id <= batch.notes.get(progress_key, -1):
        logger.info(
            "Skipping micro-batch %d of %s, which is committed already",
            batch_id,
            stream_name,
        )
        return
    with passing_folder(warehouse.spark, stream_name) as staging_folder:
        batch_df.write.parquet(staging_folder)
        handler(
            batch, warehouse.spark.read.schema(batch_df.schema).parquet(staging_folder)
        )
    batch.notes[progress_key] = batch_id
    batch.commit()
