"""DuckDB SQL reference queries for the individual load steps."""

from nightledger.model import ACCOUNTS, BANK_ENTITIES, CARDS, CLIENTS, ENTITIES, Entity
from nightledger.queries.common_sql import (
    LANDING_CTES,
    OPEN_END_SQL,
    TRANSACTION_COLUMNS_SQL,
    TIME_ORDER,
    build_business_date_cte,
    normalize_card_sql,
)

_BUSINESS_DATE = "(SELECT dt FROM business)"
_TERMINAL_ATTRIBUTES = "terminal_type, terminal_city, terminal_address"
_IS_OPEN = f"effective_to_dt IS NOT DISTINCT FROM {OPEN_END_SQL}"

_TIMESTAMP_COLUMNS = "create_dt, coalesce(update_dt, create_dt) AS change_dt"
SOURCE_CTES = f"""
clients_source AS (SELECT {", ".join(CLIENTS.columns)}, {_TIMESTAMP_COLUMNS} FROM bank_clients),
accounts_source AS (SELECT account AS account_num, valid_to, client, {_TIMESTAMP_COLUMNS} FROM bank_accounts),
cards_source AS (SELECT {normalize_card_sql()} AS card_num, account AS account_num, {_TIMESTAMP_COLUMNS} FROM bank_cards),
""" + ",".join(
    f"""
{entity.name}_staged AS (
    FROM {entity.name}_source
    WHERE change_dt > (SELECT last_update_dt FROM load_marks WHERE entity = '{entity.name}'))"""
    for entity in BANK_ENTITIES
)


def build_terminal_list_ctes(file_filter: str = "file_dt IS NOT NULL") -> str:
    """Build the ``nights`` (numbered dates) and ``listed`` (terminals per date) CTEs for files matching the filter."""
    return f"""
nights AS (
    SELECT row_number() OVER (ORDER BY file_dt) AS night, file_dt, CAST(file_dt AS TIMESTAMP) AS dt
    FROM (SELECT DISTINCT file_dt FROM raw_terminals WHERE {file_filter})),
listed AS (
    SELECT night, file_dt, dt, terminal_id, {_TERMINAL_ATTRIBUTES}, count(*) OVER (PARTITION BY night, terminal_id) > 1 AS disputed
    FROM (SELECT DISTINCT * FROM raw_terminals WHERE terminal_id IS NOT NULL) JOIN nights USING (file_dt)
    QUALIFY row_number() OVER (PARTITION BY night, terminal_id
        ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST) = 1)"""


def _build_tombstone_sql(versions_cte: str, columns: str, deletion_date: str) -> str:
    """Build SQL that selects all versions, closing and tombstoning those flagged ``gone`` on ``deletion_date``."""
    return f"""
    SELECT {columns}, effective_from_dt, if(gone, {deletion_date}, effective_to_dt) AS effective_to_dt, dlt_flg FROM {versions_cte}
    UNION ALL SELECT {columns}, {deletion_date}, {OPEN_END_SQL}, 'Y' FROM {versions_cte} WHERE gone"""


def classic_load(entity: Entity) -> str:
    name = entity.name
    key = entity.key
    columns = ", ".join(entity.columns)
    overwrite_condition = "false" if entity is CLIENTS else "closes"
    attributes = ", ".join(
        f"if({overwrite_condition}, s.{column}, v.{column}) AS {column}"
        for column in entity.attributes
    )
    return f"""
{name}_sound AS (FROM {name}_staged WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}) = 1),
{name}_closed AS (
    SELECT s.{key} IS NOT NULL AND v.{_IS_OPEN} AND v.effective_from_dt < {OPEN_END_SQL} AS closes, v.{key}, {attributes},
        if({overwrite_condition}, s.create_dt, v.effective_from_dt) AS effective_from_dt,
        if(closes, s.create_dt - INTERVAL 1 DAY, v.effective_to_dt) AS effective_to_dt, v.dlt_flg,
        v.{_IS_OPEN} AND v.dlt_flg = 'N' AND NOT EXISTS (FROM {name}_staged x WHERE x.{key} = v.{key}) AS gone
    FROM (FROM {entity.history_table} UNION ALL SELECT {columns}, create_dt, {OPEN_END_SQL}, 'N' FROM {name}_sound) v
    LEFT JOIN {name}_sound s ON s.{key} = v.{key}),
{name} AS ({_build_tombstone_sql(f"{name}_closed", columns, _BUSINESS_DATE)})"""


def corrected_load(entity: Entity) -> str:
    name = entity.name
    key = entity.key
    columns = ", ".join(entity.columns)
    return f"""
{name}_latest AS (
    FROM {name}_staged WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_dt DESC, {entity.attributes[0]} DESC NULLS LAST) = 1),
{name}_closed AS (
    SELECT v.* EXCLUDE (effective_to_dt),
        if(s.{key} IS NOT NULL AND v.{_IS_OPEN}, s.change_dt - INTERVAL 1 DAY, v.effective_to_dt) AS effective_to_dt,
        v.{_IS_OPEN} AND v.dlt_flg = 'N' AND NOT EXISTS (FROM {name}_source x WHERE x.{key} = v.{key}) AS gone
    FROM {entity.history_table} v LEFT JOIN {name}_latest s ON s.{key} = v.{key}
    WHERE (v.{_IS_OPEN} AND v.effective_from_dt >= s.change_dt) IS NOT TRUE),
{name} AS ({_build_tombstone_sql(f"{name}_closed", columns, _BUSINESS_DATE)}
    UNION ALL SELECT {columns}, change_dt, {OPEN_END_SQL}, 'N' FROM {name}_latest)"""


def _build_recursive_load_ctes(step_ctes: str) -> str:
    """Build the recursive CTEs that apply ``step_ctes`` for each file date to produce the ``terminals`` history.

    A sentinel row with a null ID keeps the recursion running when the history is empty.
    """
    return f"""
state AS (
    (SELECT CAST(0 AS BIGINT) AS night, * FROM dim_terminals_hist UNION ALL BY NAME SELECT 0 AS night)
    UNION ALL (
        WITH old AS (SELECT n.night, n.dt, s.* EXCLUDE (night) FROM state s JOIN nights n ON n.night = s.night + 1),
        tonight AS (FROM listed WHERE night IN (SELECT night FROM old)),
        {step_ctes},
        marked AS (
            SELECT *, {_IS_OPEN} AND dlt_flg = 'N' AND terminal_id NOT IN (SELECT terminal_id FROM tonight) AS gone
            FROM closed)
        {_build_tombstone_sql("marked", f"night, terminal_id, {_TERMINAL_ATTRIBUTES}", "dt")})),
terminals AS (
    SELECT * EXCLUDE (night) FROM state WHERE night = (SELECT count(*) FROM nights) AND terminal_id IS NOT NULL)"""


_NEW_VERSIONS = f"SELECT night, dt, terminal_id, {_TERMINAL_ATTRIBUTES}, dt, {OPEN_END_SQL}, 'N' FROM added"

CLASSIC_TERMINAL_CTES = _build_recursive_load_ctes(f"""
        sound AS (FROM tonight WHERE NOT disputed),
        added AS (
            SELECT l.* FROM sound l LEFT JOIN old v ON v.terminal_id = l.terminal_id
            WHERE v.terminal_id IS NULL OR l.terminal_city != v.terminal_city
                OR ({_IS_OPEN} AND l.terminal_address != v.terminal_address)),
        closed AS (
            SELECT * REPLACE (
                if({_IS_OPEN} AND effective_from_dt < {OPEN_END_SQL} AND terminal_id IN (SELECT terminal_id FROM sound),
                    dt - INTERVAL 1 DAY, effective_to_dt) AS effective_to_dt)
            FROM (FROM old UNION ALL {_NEW_VERSIONS}))""")

CORRECTED_TERMINAL_CTES = _build_recursive_load_ctes(f"""
        settled AS (FROM old WHERE {_IS_OPEN} QUALIFY count(*) OVER (PARTITION BY terminal_id) = 1 AND dlt_flg = 'N'),
        added AS (
            SELECT night, dt, terminal_id, {_TERMINAL_ATTRIBUTES} FROM tonight WHERE NOT disputed
            EXCEPT SELECT night, dt, terminal_id, {_TERMINAL_ATTRIBUTES} FROM settled),
        closed AS (
            SELECT * EXCLUDE (ends) REPLACE (if(ends, dt - INTERVAL 1 DAY, effective_to_dt) AS effective_to_dt)
            FROM (SELECT *, {_IS_OPEN} AND terminal_id IN (SELECT terminal_id FROM added) AS ends FROM old)
            WHERE (ends AND effective_from_dt >= dt) IS NOT TRUE
            UNION ALL {_NEW_VERSIONS})""")

INSERTED_CTE = f"""
inserted AS (
    SELECT {TRANSACTION_COLUMNS_SQL}, min(file_dt) OVER (PARTITION BY tran_id) AS batch_dt
    FROM parsed ANTI JOIN fact_transactions USING (tran_id) WHERE tran_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY {TIME_ORDER}) = 1)"""

_WITH_CLAUSE = f"WITH RECURSIVE {LANDING_CTES}, {SOURCE_CTES}, {build_terminal_list_ctes()}, {build_business_date_cte('2024-03-02')}"


def _history(load_ctes: str, cte_name: str) -> str:
    return f"{_WITH_CLAUSE}, {load_ctes} SELECT * REPLACE (CAST(effective_to_dt AS DATE) AS effective_to_dt) FROM {cte_name}"


LOAD_CLIENTS_HISTORY = _history(classic_load(CLIENTS), "clients")
LOAD_ACCOUNTS_HISTORY = _history(classic_load(ACCOUNTS), "accounts")
LOAD_CARDS_HISTORY = _history(classic_load(CARDS), "cards")
LOAD_TERMINALS_HISTORY = _history(CLASSIC_TERMINAL_CTES, "terminals")
SYNC_CLIENTS_HISTORY = _history(corrected_load(CLIENTS), "clients")
SYNC_ACCOUNTS_HISTORY = _history(corrected_load(ACCOUNTS), "accounts")
SYNC_CARDS_HISTORY = _history(corrected_load(CARDS), "cards")
SYNC_TERMINALS_HISTORY = _history(CORRECTED_TERMINAL_CTES, "terminals")

_CLIENT_COLUMNS = ", ".join(CLIENTS.columns)
RESYNC_CLIENTS_HISTORY = _history(
    f"""{corrected_load(CLIENTS)}, synced AS (FROM clients),
resynced AS (
    WITH dim_clients_hist AS (FROM synced),
    clients_staged AS (
        SELECT *, {_BUSINESS_DATE} AS change_dt FROM (
            SELECT {_CLIENT_COLUMNS} FROM bank_clients
            EXCEPT SELECT {_CLIENT_COLUMNS} FROM synced WHERE {_IS_OPEN} AND dlt_flg = 'N')),
    {corrected_load(CLIENTS)}
    FROM clients)""",
    "resynced",
)

_LATEST_VERSION_STARTS = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS entity, max(coalesce(effective_from_dt, effective_to_dt)) AS latest FROM {entity.name}"
    for entity in ENTITIES
)
ADVANCE_MARKS = f"""
{_WITH_CLAUSE}, {", ".join(map(classic_load, BANK_ENTITIES))}, {CLASSIC_TERMINAL_CTES}
SELECT entity, strftime(last_update_dt, '%Y-%m-%d %H:%M:%S') AS old_mark,
    strftime(coalesce(latest, last_update_dt), '%Y-%m-%d %H:%M:%S') AS new_mark
FROM load_marks LEFT JOIN ({_LATEST_VERSION_STARTS}) USING (entity)"""

EXTRACT_INCREMENTS = f"""
WITH {SOURCE_CTES}
SELECT entity, entity_key, parent_key, create_dt AS effective_from_dt,
    CAST({OPEN_END_SQL} AS DATE) AS effective_to_dt, change_dt
FROM (
    SELECT 'clients' AS entity, client_id AS entity_key, NULL AS parent_key, create_dt, change_dt FROM clients_staged
    UNION ALL SELECT 'accounts', account_num, client, create_dt, change_dt FROM accounts_staged
    UNION ALL SELECT 'cards', card_num, account_num, create_dt, change_dt FROM cards_staged)"""

KEY_SNAPSHOTS = f"""
{_WITH_CLAUSE}
SELECT 'clients' AS entity, client_id AS entity_key FROM bank_clients
UNION SELECT 'accounts', account FROM bank_accounts
UNION SELECT 'cards', card_num FROM bank_cards
UNION SELECT 'terminals', terminal_id FROM listed WHERE night = (SELECT max(night) FROM nights)"""

LOAD_TRANSACTIONS = f"WITH {LANDING_CTES} SELECT {TRANSACTION_COLUMNS_SQL}, file_dt AS batch_dt FROM parsed"

LOAD_BLACKLIST = f"WITH {LANDING_CTES} SELECT entry_dt, passport_num, file_dt AS batch_dt FROM entries"

TRANSACTION_REJECTS = f"""
WITH {LANDING_CTES}
SELECT file_name, {TRANSACTION_COLUMNS_SQL},
    CASE WHEN NOT bad_amount THEN 'time' WHEN NOT bad_time THEN 'amount' ELSE 'both' END AS reason
FROM raw_transactions WHERE bad_time OR bad_amount"""

MERGE_TRANSACTIONS = f"WITH {LANDING_CTES}, {INSERTED_CTE} FROM inserted"

MERGE_BLACKLIST = f"""
WITH {LANDING_CTES}
SELECT passport_num, min(entry_dt) AS entry_dt, min(file_dt) AS first_file_dt, max(file_dt) AS last_file_dt,
    count(DISTINCT file_name) AS files
FROM entries WHERE passport_num IS NOT NULL GROUP BY passport_num"""

BACKFILL_TERMINAL_HISTORY = f"""
{_WITH_CLAUSE},
runs AS (
    SELECT terminal_id, {_TERMINAL_ATTRIBUTES}, min(file_dt) AS effective_from_dt, max(night) + 1 AS night
    FROM (SELECT *, night - row_number() OVER (PARTITION BY terminal_id, {_TERMINAL_ATTRIBUTES} ORDER BY night) AS run FROM listed)
    GROUP BY terminal_id, {_TERMINAL_ATTRIBUTES}, run)
SELECT terminal_id, {_TERMINAL_ATTRIBUTES}, effective_from_dt, coalesce(file_dt - 1, CAST({OPEN_END_SQL} AS DATE)) AS effective_to_dt
FROM runs LEFT JOIN nights USING (night)"""

TERMINAL_DAILY_CHANGES = f"""
{_WITH_CLAUSE}
SELECT nights.file_dt, coalesce(a.terminal_id, b.terminal_id) AS terminal_id,
    CASE WHEN a.night IS NULL THEN 'added' WHEN b.night IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.terminal_type AS old_type, a.terminal_city AS old_city, a.terminal_address AS old_address,
    b.terminal_type AS new_type, b.terminal_city AS new_city, b.terminal_address AS new_address
FROM listed a FULL JOIN listed b ON b.terminal_id = a.terminal_id AND b.night = a.night + 1
JOIN nights ON nights.night = coalesce(b.night, a.night + 1)
WHERE nights.night > 1 AND (change_type != 'changed' OR old_type IS DISTINCT FROM new_type
    OR old_city IS DISTINCT FROM new_city OR old_address IS DISTINCT FROM new_address)"""
