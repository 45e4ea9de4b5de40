"""The warehouse's data model: its four entities and the schemas of its tables."""

from dataclasses import dataclass

# Sentinel end timestamp for open SCD2 versions. The flags mark whether the record was deleted from its source.
OPEN_END = "5999-12-31 00:00:00"
FLAG_NOT_DELETED = "N"
FLAG_DELETED = "Y"

TRANSACTIONS_TABLE = "fact_transactions"
BLACKLIST_TABLE = "fact_passport_blacklist"
WATERMARKS_TABLE = "load_marks"
REPORT_TABLE = "rep_fraud"
EVENTS_TABLE = "fraud_events"

TRANSACTION_COLUMNS = (
    "tran_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
# Metadata about the source record that a landed row was parsed from.
ORIGIN_COLUMNS = ("damage", "raw_record")
REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
EVENT_COLUMNS = ("tran_id", "client_id", "rule", *REPORT_COLUMNS)


@dataclass(frozen=True)
class Entity:
    """A type 2 slowly changing dimension (SCD2), stored as one row per version."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def history_table(self) -> str:
        return f"dim_{self.name}_hist"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (*self.columns, "effective_from_dt", "effective_to_dt", "dlt_flg")


CLIENTS = Entity(
    "clients",
    "client_id",
    (
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
)
ACCOUNTS = Entity("accounts", "account_num", ("valid_to", "client"))
CARDS = Entity("cards", "card_num", ("account_num",))
TERMINALS = Entity(
    "terminals", "terminal_id", ("terminal_type", "terminal_city", "terminal_address")
)

BANK_ENTITIES = (CLIENTS, ACCOUNTS, CARDS)
ENTITIES = (*BANK_ENTITIES, TERMINALS)

_CLIENT_DDL = (
    "client_id string, last_name string, first_name string, patronymic string, date_of_birth timestamp_ntz, "
    "passport_num string, passport_valid_to timestamp_ntz, phone string"
)
_TERMINAL_DDL = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
_AUDIT_TIMESTAMPS_DDL = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_VERSION_DDL = (
    "effective_from_dt timestamp_ntz, effective_to_dt timestamp_ntz, dlt_flg string"
)

REPORT_SCHEMA = (
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, "
    "report_dt timestamp_ntz"
)

SCHEMAS = {
    "bank_clients": f"{_CLIENT_DDL}, {_AUDIT_TIMESTAMPS_DDL}",
    "bank_accounts": f"account string, valid_to timestamp_ntz, client string, {_AUDIT_TIMESTAMPS_DDL}",
    "bank_cards": f"card_num string, account string, {_AUDIT_TIMESTAMPS_DDL}",
    CLIENTS.history_table: f"{_CLIENT_DDL}, {_VERSION_DDL}",
    ACCOUNTS.history_table: f"account_num string, valid_to timestamp_ntz, client string, {_VERSION_DDL}",
    CARDS.history_table: f"card_num string, account_num string, {_VERSION_DDL}",
    TERMINALS.history_table: f"{_TERMINAL_DDL}, {_VERSION_DDL}",
    TRANSACTIONS_TABLE: (
        "tran_id string, trans_date timestamp_ntz, amt decimal(12,2), card_num string, oper_type string, "
        "oper_result string, terminal string, fraud_label int, file_name string, batch_dt date"
    ),
    BLACKLIST_TABLE: "entry_dt timestamp_ntz, passport_num string, file_name string, batch_dt date",
    WATERMARKS_TABLE: "entity string, last_update_dt timestamp_ntz",
    REPORT_TABLE: f"{REPORT_SCHEMA}, business_dt date",
    EVENTS_TABLE: f"tran_id string, client_id string, rule int, {REPORT_SCHEMA}, business_dt date",
}
