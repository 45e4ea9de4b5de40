"""Helpers for building small, hand-written test inputs."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.sources.landing import Feed, LandingZone
from nightledger.sources.warehouse import Batch
from tests.snapshots import OPEN_END_DATETIME, TABLE_SCHEMAS

PAST_DATETIME = datetime(2020, 1, 1)
FUTURE_DATETIME = datetime(2030, 1, 1)

parse_datetime = datetime.fromisoformat


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a snapshot table."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def land(zone: LandingZone, feed: Feed, file_name: str, rows: Iterable[tuple]) -> Path:
    """Write a CSV file to the landing zone, simulating a delivery from the bank's source systems."""
    path = Path(zone.folder) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=feed.encoding, newline="") as file:
        csv.writer(file, delimiter=";").writerows([feed.header, *rows])
    return path


@contextmanager
def days_read() -> Iterator[dict[str, set[str]]]:
    """Track which partitions a batch reads from each table partitioned by day."""
    days_by_table = defaultdict(set)
    original_read = Batch.read

    def read_with_tracking(batch: Batch, name: str, *args, **kwargs) -> DataFrame:
        df = original_read(batch, name, *args, **kwargs)
        days_by_table[name].update(
            re.findall("/day=([^/]+)/", " ".join(df.inputFiles()))
        )
        return df

    with patch.object(Batch, "read", read_with_tracking):
        yield days_by_table


def list_file_names(folder: str) -> list[str]:
    return sorted(
        path.name for path in Path(folder.removeprefix("file:")).glob("[!.]*")
    )


def make_fact_row(
    tran_id: str,
    timestamp: str,
    card: str,
    terminal: str = "north",
    amt: int = 10,
    result: str = "SUCCESS",
) -> tuple:
    return (
        tran_id,
        parse_datetime(timestamp),
        Decimal(amt),
        card,
        "PAYMENT",
        result,
        terminal,
        None,
    )


def make_raw_row(
    tran_id: str,
    timestamp: str,
    card: str,
    terminal: str = "north",
    amt: str = "10",
    result: str = "SUCCESS",
) -> tuple:
    return tran_id, timestamp, amt, card, "PAYMENT", result, terminal


def make_valid_bank_tables(*client_names: str) -> dict[str, list[tuple]]:
    """Build synthetic source and history tables: one client, account and card per name, and terminals in two cities."""
    clients = [
        (name, "Ли", "Ия", None, None, f"passport-{name}", FUTURE_DATETIME, "+0")
        for name in client_names
    ]
    accounts = [(f"account-{name}", FUTURE_DATETIME, name) for name in client_names]
    cards = [(name, f"account-{name}") for name in client_names]
    terminals = [
        ("north", "POS", "North", "1"),
        ("south", "POS", "South", "2"),
        ("nowhere", "POS", None, "3"),
    ]
    source_tables = {"clients": clients, "accounts": accounts, "cards": cards}
    history_tables = source_tables | {"terminals": terminals}
    return {
        **{
            f"bank_{name}": [(*row, PAST_DATETIME, None) for row in rows]
            for name, rows in source_tables.items()
        },
        **{
            f"dim_{name}_hist": [
                (*row, PAST_DATETIME, OPEN_END_DATETIME, "N") for row in rows
            ]
            for name, rows in history_tables.items()
        },
        "load_marks": [(name, PAST_DATETIME) for name in history_tables],
    }
