"""Builders for small test snapshots. All names, numbers and malformed records are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.model import ENTITIES, WATERMARKS_TABLE, SCHEMAS, TRANSACTIONS_TABLE
from nightledger.sources.landing import FEEDS

OPEN_END_DATETIME = datetime(5999, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_STORED_TABLES = (
    "bank_clients",
    "bank_accounts",
    "bank_cards",
    WATERMARKS_TABLE,
    *(entity.history_table for entity in ENTITIES),
)
TABLE_SCHEMAS = {
    **{table: SCHEMAS[table] for table in _STORED_TABLES},
    **{f"landing_{feed.kind}": f"{feed.schema}, file_name string" for feed in FEEDS},
    TRANSACTIONS_TABLE: SCHEMAS[TRANSACTIONS_TABLE].removesuffix(
        ", file_name string, batch_dt date"
    ),
}


def write_snapshot(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the given rows as a Parquet snapshot. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (name, _ARROW_TYPES[data_type])
                for name, data_type in map(str.split, ddl.split(", "))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


class EdgeCaseBankGenerator:
    """Generate random bank tables with a high proportion of edge cases.

    Low-cardinality keys and amounts and coarse-grained timestamps make ties, boundary values and overlaps
    common. Every nullable column gets some nulls, rows are duplicated, and a third of the facts are skewed to one card.
    With the default seed, every rule is triggered and every query returns rows.
    """

    def __init__(self, seed: int = 12):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        clients, accounts, cards, terminals = (
            [f"{prefix}{n:02}" for n in range(16)] for prefix in "KACT"
        )
        padded_cards = [*cards, " C01", "C02  ", "\tC03", "  "]
        return {
            "bank_clients": [
                (key, *self._client(), *self._stamps()) for key in [*clients[2:], "K99"]
            ],
            "bank_accounts": [
                (key, *self._account(), *self._stamps())
                for key in [*accounts[2:], "A99"]
            ],
            "bank_cards": [
                (key, *self._card(), *self._stamps())
                for key in padded_cards
                if key != "C05"
            ],
            "dim_clients_hist": self._history(clients, self._client),
            "dim_accounts_hist": self._history(accounts, self._account),
            "dim_cards_hist": self._history(padded_cards, self._card),
            "dim_terminals_hist": self._history(terminals, self._terminal),
            WATERMARKS_TABLE: [
                *((entity.name, datetime(2024, 2, 26)) for entity in ENTITIES),
                ("branches", None),
            ],
            TRANSACTIONS_TABLE: self._repeating(
                [(*row, self._pick(0, 1, 2)) for row in self._transactions(700, 26)]
            ),
            "landing_transactions": self._repeating(
                [self._landed(row) for row in self._transactions(500, 31)]
            ),
            "landing_terminals": self._terminal_lists([*terminals, "T99", None, ""]),
            "landing_blacklist": self._repeating([self._entry() for _ in range(25)]),
        }

    def _pick(self, *values, nulls: float = 0.04):
        return None if self._random.random() < nulls else self._random.choice(values)

    def _key(self, prefix: str) -> str | None:
        return self._pick(*(f"{prefix}{n:02}" for n in range(17)))

    def _repeating(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self._random.choices(rows, k=len(rows) // 10)
        return self._random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def _day(self, min_offset: int, max_offset: int) -> datetime:
        return datetime(2024, 1, 31) + timedelta(
            days=self._random.randint(min_offset, max_offset)
        )

    def _stamps(self) -> tuple:
        return self._pick(
            self._day(-400, 0), self._day(24, 29), nulls=0.15
        ), self._pick(self._day(25, 30), nulls=0.3)

    def _expiry(self) -> datetime | None:
        return self._pick(
            self._day(25, 32), self._day(59, 62), *[datetime(2030, 1, 1)] * 4
        )

    def _client(self) -> tuple:
        names = (
            self._pick("Иванов", ' О"Нил; ', "Ли\r\nСу"),
            self._pick("Ия", "Йо"),
            self._pick("", "Ильич", nulls=0.3),
        )
        passport = self._pick(*(f"P{n}" for n in range(60)))
        phone = self._pick("", *(f"+{n}" for n in range(200)))
        return *names, self._pick(datetime(1960, 5, 1)), passport, self._expiry(), phone

    def _account(self) -> tuple:
        return self._expiry(), self._key("K")

    def _card(self) -> tuple:
        return (self._key("A"),)

    def _terminal(self) -> tuple:
        return (
            self._pick("ATM", "POS"),
            self._pick("Тверь", "ТВЕРЬ", "Омск", "Омск "),
            self._pick("д. 1", 'д. 2;\n"б"'),
        )

    def _history(self, keys: list[str], generate_attributes) -> list[tuple]:
        rows = []
        for key in keys:
            values = generate_attributes()
            rows.append(
                (
                    key,
                    *values,
                    self._day(-300, 3),
                    self._pick(
                        OPEN_END_DATETIME,
                        OPEN_END_DATETIME,
                        OPEN_END_DATETIME,
                        self._day(20, 26),
                    ),
                    "N",
                )
            )
            for _ in range(self._random.choice([0, 0, 1, 2, 6])):
                values = self._pick(values, generate_attributes(), nulls=0)
                start = self._day(14, 28) + timedelta(
                    hours=self._random.choice([0, 0, 12, 23])
                )
                end = start + timedelta(
                    hours=self._random.choice([-48, -24, -23, 0, 12, 72])
                )
                rows.append(
                    (
                        key,
                        *values,
                        self._pick(start),
                        self._pick(end, end, OPEN_END_DATETIME),
                        self._random.choice("NNNY"),
                    )
                )
        return self._repeating(rows)

    def _transactions(self, min_rows: int, last_day: int) -> list[tuple]:
        rows = []
        while len(rows) < min_rows:
            card = self._pick(
                "C00", self._key("C"), self._pick(self._key("C"), " C01 ", "C02", " ")
            )
            day = self._random.choice(
                [self._day(last_day - 6, last_day), self._day(10, last_day)]
            )
            midnight_offset = self._random.choice([-60, -20, -10, 0])
            timestamp = day + timedelta(
                minutes=self._random.choice(
                    [midnight_offset, 120 * self._random.randrange(12)]
                )
            )
            amount = self._random.choice([900, 50, 5])
            gap_seconds = self._random.choice(
                [[0, 1, 300, 300, 600], [0, 300, 600, 1200, 3599, 3600]]
            )
            for remaining_attempts in reversed(range(self._random.randint(1, 6))):
                timestamp += timedelta(seconds=self._random.choice(gap_seconds))
                amount -= self._random.choice([0, 0, *[10] * 6, -10])
                jittered_timestamp = timestamp + timedelta(
                    microseconds=self._random.choice([0] * 9 + [400_001])
                )
                tran_id = self._pick(f"{self._random.randrange(5000):04}")
                amt = self._pick(Decimal(amount) / 4)
                result = self._pick(
                    *["REJECT" if remaining_attempts else "SUCCESS"] * 12,
                    "REJECT",
                    "SUCCESS",
                    "success",
                )
                operation = self._pick("PAYMENT", "WITHDRAW", 'DÉPÔT; "a"\nb')
                rows.append(
                    (
                        tran_id,
                        self._pick(jittered_timestamp),
                        amt,
                        card,
                        operation,
                        result,
                        self._key("T"),
                    )
                )
        return rows

    def _file(self, prefix: str) -> str:
        dated_names = [
            f"{prefix}_{day}2024.csv" for day in ("2702", "2802", "0103", "0203")
        ]
        undated_names = [
            f"{prefix}_30022024.csv",
            f"{prefix} 100%+[b].csv",
            "_stray/ф.txt",
        ]
        return self._random.choice(dated_names * 4 + undated_names)

    def _landed(self, row: tuple) -> tuple:
        tran_id, timestamp, amount, *other_fields = row
        raw_timestamp = self._pick(
            *[timestamp and str(timestamp)] * 60,
            "",
            "2024-02-30 10:00:00",
            "2024-02-27 10:00:00\n",
            nulls=0,
        )
        raw_amount = None if amount is None else str(amount).replace(".", ",")
        raw_amount = self._pick(
            *[raw_amount] * 80, "", "1,239", "1.5", "12345678901", nulls=0
        )
        return (
            tran_id,
            raw_timestamp,
            raw_amount,
            *other_fields,
            self._file("transactions"),
        )

    def _terminal_lists(self, terminal_ids: list[str | None]) -> list[tuple]:
        file_names = [
            f"terminals_{day}.csv"
            for day in (
                "27022024",
                "28022024",
                "01032024",
                "02032024",
                "03032024",
                "old",
            )
        ]
        rows = []
        for terminal_id in terminal_ids:
            variants = [self._terminal()] * 3 + [self._terminal()]
            for file_name in file_names:
                for _ in range(self._random.choice([0, 1, 1, 1, 2])):
                    rows.append(
                        (terminal_id, *self._random.choice(variants), file_name)
                    )
        return rows

    def _entry(self) -> tuple:
        entry_dt = self._pick(*[str(self._day(20, 29))] * 6, "", "27.02.2024")
        return (
            entry_dt,
            self._pick("", *(f"P{n}" for n in range(10))),
            self._file("passport_blacklist"),
        )
