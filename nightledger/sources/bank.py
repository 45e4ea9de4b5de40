"""Parquet and JDBC readers for the bank's client, account and card source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.model import SCHEMAS, Entity


class BankSource(Protocol):
    """Interface for reading the current state of the bank's tables."""

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetBankSource:
    """A source folder containing ``bank_clients.parquet``, ``bank_accounts.parquet`` and ``bank_cards.parquet``."""

    folder: str

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        table_name = f"bank_{entity.name}"
        return spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )


@dataclass(frozen=True)
class JdbcBankSource:
    """A JDBC source for the ``clients``, ``accounts`` and ``cards`` tables in ``schema``.

    ``properties`` (user, password, etc.) are passed through to Spark's JDBC source. The watermark filter and
    column selection are pushed down to the database. Keys are strings, so Spark cannot range-partition the
    read. To read in parallel, provide a ``key_hash`` expression in the database's SQL dialect, such as
    ``ORA_HASH({key})``. Each row is read exactly once, even if its hash is negative or null.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "bank"
    key_hash: str | None = None
    connections: int = 16

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        fields = StructType.fromDDL(SCHEMAS[f"bank_{entity.name}"]).fields
        df = spark.read.jdbc(
            self.url,
            f"{self.schema}.{entity.name}",
            predicates=self._shares(fields[0].name),
            properties={
                "preferTimestampNTZ": "true",
                "fetchsize": "10000",
                **self.properties,
            },
        )
        return df.select(
            *[
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in fields
            ]
        )

    def _shares(self, key_column: str) -> list[str] | None:
        if self.key_hash is None:
            return None
        partition_expr = f"COALESCE(ABS(MOD({self.key_hash.format(key=key_column)}, {self.connections})), 0)"
        return [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]
