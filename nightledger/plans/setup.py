"""Initialize a warehouse, either empty or from existing tables."""

from collections.abc import Mapping

from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_literal
from nightledger.model import ENTITIES, WATERMARKS_TABLE, SCHEMAS
from nightledger.runtime import create_single_row_df
from nightledger.sources.warehouse import Warehouse

# Predates every change, so the first load extracts the bank's tables in full.
INITIAL_WATERMARK = "1900-01-01"


def create_warehouse(
    warehouse: Warehouse, existing_tables: Mapping[str, str] | None = None
) -> Warehouse:
    """Create the initial commit. ``existing_tables`` maps table names to Parquet paths, which are attached in place."""
    existing_tables = existing_tables or {}
    if unknown_tables := sorted(set(existing_tables) - set(SCHEMAS)):
        raise ValueError(
            f"These are not tables of the warehouse: {', '.join(unknown_tables)}"
        )
    with warehouse.begin() as batch:
        if batch.number > 1:
            raise FileExistsError(f"There is a warehouse in {warehouse.root} already.")
        for table, folder in existing_tables.items():
            batch.attach(table, folder)
        if not batch.has(WATERMARKS_TABLE):
            entity_names = F.explode(F.lit([entity.name for entity in ENTITIES]))
            watermarks = (
                create_single_row_df(warehouse.spark)
                .select(entity_names, timestamp_literal(INITIAL_WATERMARK))
                .toDF("entity", "last_update_dt")
            )
            batch.replace(WATERMARKS_TABLE, watermarks)
    return warehouse
