"""DuckDB reference SQL for the data quality checks and history queries."""

from nightledger.model import (
    ACCOUNTS,
    BANK_ENTITIES,
    CARDS,
    CLIENTS,
    ENTITIES,
    TERMINALS,
    Entity,
)
from nightledger.queries.common_sql import (
    AS_OF_CTES,
    HISTORY_CTES,
    LANDING_CTES,
    OPEN_END_SQL,
    RESOLVED_CTES,
    TRANSACTION_COLUMNS_SQL,
    WAREHOUSE_CTES,
    TIME_ORDER,
    build_business_date_cte,
    normalize_card_sql,
    build_as_of_lookup_sql,
    cast_money_sql,
)
from nightledger.queries.loading_sql import SOURCE_CTES, classic_load, corrected_load

_IS_ACTIVE = f"effective_to_dt = {OPEN_END_SQL} AND dlt_flg = 'N'"
_EXCLUSIVE_END = "effective_to_dt + INTERVAL 1 DAY"
_CLIENT_ATTRIBUTES = ", ".join(CLIENTS.attributes)


def _key(entity: Entity) -> str:
    return normalize_card_sql() if entity is CARDS else entity.key


LANDING_INVENTORY = f"""
WITH {LANDING_CTES},
variants AS (
    SELECT file_name, terminal_id, count(*) AS variants FROM (SELECT DISTINCT * FROM raw_terminals) GROUP BY ALL),
files AS (
    SELECT kind, file_name, file_dt, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows
    FROM (
        SELECT 'transactions' AS kind, file_name, file_dt, bad_time OR bad_amount AS bad FROM raw_transactions
        UNION ALL SELECT 'blacklist', file_name, file_dt, bad FROM raw_blacklist
        UNION ALL SELECT 'terminals', file_name, file_dt, variants IS DISTINCT FROM 1
            FROM raw_terminals LEFT JOIN variants USING (file_name, terminal_id))
    GROUP BY ALL)
SELECT *, (SELECT count(*) FROM files o WHERE o.file_dt = f.file_dt) = 3 AS night_complete,
    (SELECT CAST(nullif(count(*), 0) AS INT) FROM files o WHERE o.kind = f.kind AND o.file_dt <= f.file_dt) AS load_rank
FROM files f"""


def _build_reconciliation_sql(entity: Entity) -> str:
    name = entity.name
    key = entity.key
    attributes = ", ".join(entity.attributes)
    return f"""(
WITH bank AS (SELECT {key} AS entity_key, {attributes} FROM {name}_source),
live AS (SELECT {_key(entity)} AS entity_key, {attributes} FROM {entity.history_table} WHERE {_IS_ACTIVE})
SELECT '{name}' AS entity, entity_key,
    CASE WHEN NOT EXISTS (FROM live WHERE live.entity_key = k.entity_key) THEN 'missing'
        WHEN NOT EXISTS (FROM bank WHERE bank.entity_key = k.entity_key) THEN 'deleted' ELSE 'different' END AS status,
    EXISTS (FROM {name}_staged WHERE {key} = k.entity_key) AS in_increment
FROM ((SELECT entity_key FROM bank UNION SELECT entity_key FROM live)
    EXCEPT SELECT entity_key FROM (FROM bank INTERSECT FROM live)) k
WHERE entity_key IS NOT NULL)"""


SOURCE_RECONCILIATION = f"WITH {SOURCE_CTES} FROM ({' UNION ALL '.join(map(_build_reconciliation_sql, BANK_ENTITIES))})"

ORPHAN_REFERENCES = f"""
WITH {WAREHOUSE_CTES},
referring(link, missing_key) AS (
    SELECT 'transaction_card', {normalize_card_sql()} FROM facts UNION ALL SELECT 'transaction_terminal', terminal FROM facts
    UNION ALL SELECT 'card_account', account_num FROM cards UNION ALL SELECT 'account_client', client FROM accounts),
known(link, missing_key) AS (
    SELECT 'transaction_card', {normalize_card_sql()} FROM cards UNION ALL SELECT 'transaction_terminal', terminal_id FROM terminals
    UNION ALL SELECT 'card_account', account_num FROM accounts
    UNION ALL SELECT 'account_client', client_id FROM clients)
SELECT link, missing_key, count(*) AS row_count FROM referring ANTI JOIN known USING (link, missing_key) GROUP BY ALL"""


def _build_use_outside_validity_sql(
    entity: Entity, join_key: str, match_column: str
) -> str:
    versions_sql = f"FROM {entity.name} WHERE {_key(entity)} = t.{join_key} AND dlt_flg = 'N' AND effective_from_dt < {_EXCLUSIVE_END}"
    return f"""
    SELECT '{entity.name}' AS entity, {join_key} AS entity_key, trans_date, amt, oper_result,
        EXISTS ({versions_sql} AND effective_from_dt <= trans_date) AS earlier,
        EXISTS ({versions_sql} AND effective_from_dt > trans_date) AS later
    FROM with_card t
    WHERE {match_column} IS NULL AND trans_date IS NOT NULL AND EXISTS (FROM {entity.name} WHERE {_key(entity)} = t.{join_key})"""


USE_OUTSIDE_VALIDITY = f"""
WITH {WAREHOUSE_CTES}, {AS_OF_CTES}
SELECT entity, entity_key,
    if(earlier, if(later, 'in_gap', 'after_closing'), if(later, 'before_opening', 'never_in_force')) AS period,
    count(*) AS transactions, {cast_money_sql("sum(amt) FILTER (oper_result = 'SUCCESS')")} AS success_amt,
    min(trans_date) AS first_use, max(trans_date) AS last_use
FROM ({_build_use_outside_validity_sql(CARDS, "card_number", "card_since")}
    UNION ALL {_build_use_outside_validity_sql(TERMINALS, "terminal", "terminal_id")})
GROUP BY ALL"""

BLACKLIST_DAILY_CHANGES = f"""
WITH {LANDING_CTES},
nights AS (
    SELECT DISTINCT file_dt, dense_rank() OVER (ORDER BY file_dt) AS night
    FROM raw_blacklist WHERE file_dt IS NOT NULL),
listed AS (
    SELECT night, passport AS passport_num, min(parsed_dt) AS entered,
        night = min(night) OVER (PARTITION BY passport) AS is_first
    FROM raw_blacklist JOIN nights USING (file_dt) WHERE passport IS NOT NULL GROUP BY night, passport)
SELECT file_dt, coalesce(a.passport_num, b.passport_num) AS passport_num,
    if(a.night IS NULL, if(b.is_first, 'added', 'relisted'), 'dropped') AS change_type,
    coalesce(a.entered, b.entered) AS entry_dt,
    if(b.is_first, CAST(file_dt - CAST(b.entered AS DATE) AS INT), NULL) AS delay_days
FROM listed a FULL JOIN listed b ON b.passport_num = a.passport_num AND b.night = a.night + 1
JOIN nights ON nights.night = coalesce(b.night, a.night + 1)
WHERE nights.night > 1 AND (a.night IS NULL OR b.night IS NULL)"""

REPEATED_TRANSACTIONS = f"""
WITH {LANDING_CTES}
SELECT tran_id, count(*) FILTER (stored) AS stored_rows, count(*) FILTER (NOT stored) AS landed_rows,
    max(variant) AS variants, {cast_money_sql("sum(amt) FILTER (place > 1)")} AS excess_amt
FROM (
    SELECT *, row_number() OVER w AS place, dense_rank() OVER w AS variant
    FROM (SELECT {TRANSACTION_COLUMNS_SQL}, true AS stored FROM fact_transactions UNION ALL SELECT {TRANSACTION_COLUMNS_SQL}, false FROM parsed)
    WINDOW w AS (PARTITION BY tran_id ORDER BY {TIME_ORDER}))
WHERE tran_id IS NOT NULL GROUP BY tran_id HAVING count(*) > 1"""

LATE_ARRIVALS = f"""
WITH {LANDING_CTES}
SELECT file_dt, CAST(file_dt - CAST(trans_date AS DATE) AS INT) AS lag_days, count(*) AS row_count,
    {cast_money_sql("sum(amt)")} AS total_amt, count(*) / sum(count(*)) OVER (PARTITION BY file_dt) AS share
FROM parsed WHERE file_dt IS NOT NULL GROUP BY file_dt, lag_days"""


def _build_history_audit_sql(entity: Entity) -> str:
    return f"""
SELECT '{entity.name}' AS entity, {entity.key} AS entity_key, count(*) AS versions,
    CAST(sum(copies - 1) AS BIGINT) AS repeats, count(*) FILTER (effective_to_dt = {OPEN_END_SQL}) AS open_versions,
    count(*) FILTER (NOT covers) AS empty_versions,
    count(*) FILTER (covers AND dlt_flg = 'N' AND effective_from_dt < reached) AS overlap_count,
    count(*) FILTER (covers AND dlt_flg = 'N' AND effective_from_dt > reached) AS gap_count
FROM (
    SELECT *, max({_EXCLUSIVE_END}) OVER (PARTITION BY {entity.key}, covers, dlt_flg ORDER BY effective_from_dt, effective_to_dt
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM (
        SELECT *, coalesce(effective_from_dt < {_EXCLUSIVE_END}, false) AS covers, count(*) AS copies
        FROM {entity.history_table} GROUP BY ALL))
GROUP BY {entity.key}"""


HISTORY_AUDIT = f"""
FROM ({" UNION ALL ".join(map(_build_history_audit_sql, ENTITIES))})
WHERE open_versions != 1 OR greatest(repeats, empty_versions, overlap_count, gap_count) > 0"""


def _build_load_comparison_sql(entity: Entity) -> str:
    def build_key_status_sql(load_ctes: str, alias: str) -> str:
        return f"""(
    WITH {load_ctes} SELECT {entity.key},
        CASE WHEN bool_or({_IS_ACTIVE}) THEN 'live'
            WHEN bool_or(effective_to_dt = {OPEN_END_SQL}) THEN 'deleted' ELSE 'closed' END AS {alias}
    FROM {entity.name} GROUP BY ALL)"""

    return f"""
SELECT '{entity.name}' AS entity, held IS NOT NULL AS in_source, coalesce(one, 'absent') AS classic,
    coalesce(other, 'absent') AS corrected, count(*) AS key_count
FROM (SELECT DISTINCT {entity.key}, true AS held FROM {entity.name}_source WHERE {entity.key} IS NOT NULL)
FULL JOIN {build_key_status_sql(classic_load(entity), "one")} USING ({entity.key})
FULL JOIN {build_key_status_sql(corrected_load(entity), "other")} USING ({entity.key}) GROUP BY ALL"""


HISTORY_LOAD_COMPARISON = f"""
WITH {SOURCE_CTES}, {build_business_date_cte("2024-03-02")} FROM ({" UNION ALL ".join(map(_build_load_comparison_sql, BANK_ENTITIES))})"""

REPAIR_CLIENT_HISTORY = f"""
WITH {HISTORY_CTES},
moments AS (SELECT client_id, effective_from_dt AS since FROM clients UNION SELECT client_id, {_EXCLUSIVE_END} FROM clients),
pieces AS (
    SELECT m.client_id, {_CLIENT_ATTRIBUTES}, since, until,
        place - row_number() OVER (PARTITION BY m.client_id, {_CLIENT_ATTRIBUTES} ORDER BY since) AS run
    FROM (
        SELECT *, lead(since) OVER w AS until, row_number() OVER w AS place FROM moments
        WINDOW w AS (PARTITION BY client_id ORDER BY since)) m
    JOIN ({build_as_of_lookup_sql(CLIENTS, "FROM moments")}) ON asked_key = m.client_id AND asked_at = since)
SELECT client_id, {_CLIENT_ATTRIBUTES}, min(since) AS valid_from,
    if(max(until) > {OPEN_END_SQL}, NULL, max(until)) AS valid_until
FROM pieces GROUP BY client_id, {_CLIENT_ATTRIBUTES}, run"""

_OWNERSHIP_COLUMNS = "account_num, valid_to, client_id, passport_num, passport_valid_to"
_VERSION_BOUNDS = "unnest([v.effective_from_dt, v.effective_to_dt + INTERVAL 1 DAY])"

CARD_OWNERSHIP_PERIODS = f"""
WITH {WAREHOUSE_CTES},
moments(card_num, trans_date) AS (
    SELECT {normalize_card_sql()}, {_VERSION_BOUNDS} FROM cards v
    UNION SELECT {normalize_card_sql()}, {_VERSION_BOUNDS} FROM cards JOIN accounts v USING (account_num)
    UNION SELECT {normalize_card_sql()}, {_VERSION_BOUNDS} FROM cards JOIN accounts USING (account_num) JOIN clients v ON client_id = client),
taken AS (SELECT *, CAST(NULL AS VARCHAR) AS terminal FROM moments WHERE trans_date IS NOT NULL),
{RESOLVED_CTES},
pieces AS (
    SELECT *, lead(trans_date) OVER w AS until, row_number() OVER w - row_number() OVER (
        PARTITION BY card_number, card_since IS NULL, {_OWNERSHIP_COLUMNS} ORDER BY trans_date) AS run
    FROM resolved WINDOW w AS (PARTITION BY card_number ORDER BY trans_date))
SELECT card_number, min(trans_date) AS held_from, if(max(until) > {OPEN_END_SQL}, NULL, max(until)) AS held_until, {_OWNERSHIP_COLUMNS}
FROM pieces WHERE card_since IS NOT NULL GROUP BY card_number, {_OWNERSHIP_COLUMNS}, run"""

_ATTRIBUTES_AS_STRINGS = ", ".join(
    (
        f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
        if name in ("date_of_birth", "passport_valid_to")
        else name
    )
    for name in CLIENTS.attributes
)
CLIENT_CHANGE_LOG = f"""
SELECT client_id, effective_from_dt AS changed_at, attribute, lag(new_value) OVER w AS old_value, new_value
FROM (
    SELECT *, unnest({list(CLIENTS.attributes)}) AS attribute, unnest([{_ATTRIBUTES_AS_STRINGS}]) AS new_value
    FROM dim_clients_hist WHERE dlt_flg = 'N' AND effective_from_dt < {_EXCLUSIVE_END})
WINDOW w AS (PARTITION BY client_id, attribute
    ORDER BY effective_from_dt, effective_to_dt, {", ".join(f"{name} NULLS FIRST" for name in CLIENTS.attributes)})
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""

_AS_OF_TIMESTAMP = "TIMESTAMP '2024-02-15 12:00:00'"
CARD_HOLDERS_AS_OF = f"""
WITH {HISTORY_CTES}
SELECT c.asked_key AS card_number, c.effective_from_dt AS card_since, a.account_num, a.valid_to,
    k.client_id, k.last_name, k.passport_num, k.phone
FROM ({build_as_of_lookup_sql(CARDS, f"SELECT {normalize_card_sql()}, {_AS_OF_TIMESTAMP} FROM cards")}) c
LEFT JOIN ({build_as_of_lookup_sql(ACCOUNTS, f"SELECT account_num, {_AS_OF_TIMESTAMP} FROM accounts")}) a ON a.account_num = c.account_num
LEFT JOIN ({build_as_of_lookup_sql(CLIENTS, f"SELECT client_id, {_AS_OF_TIMESTAMP} FROM clients")}) k ON k.client_id = a.client"""

_EFFECTIVE_KEYS = " UNION ALL ".join(
    f"""SELECT '{entity.name}' AS entity, asked_key, asked_at
    FROM ({build_as_of_lookup_sql(entity, f"SELECT {_key(entity)}, unnest((SELECT list(day) FROM days)) FROM {entity.name}")})"""
    for entity in ENTITIES
)
DAILY_KEYS_IN_FORCE = f"""
WITH {HISTORY_CTES},
days AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-29', TIMESTAMP '2024-02-26', INTERVAL 1 DAY)) AS day),
present AS ({_EFFECTIVE_KEYS}),
compared AS (
    FROM (SELECT entity, asked_key, asked_at AS day, true AS today FROM present)
    FULL JOIN (SELECT entity, asked_key, asked_at + INTERVAL 1 DAY AS day, true AS yesterday FROM present)
        USING (entity, asked_key, day))
SELECT entity, CAST(day AS DATE) AS as_of_dt, count(today) AS in_force,
    count(today) FILTER (yesterday IS NULL) AS entered, count(yesterday) FILTER (today IS NULL) AS departed
FROM (SELECT day, unnest({[entity.name for entity in ENTITIES]}) AS entity FROM days WHERE day > '2024-01-29')
LEFT JOIN compared USING (entity, day) GROUP BY ALL"""

SHARED_PASSPORTS = f"""
WITH {WAREHOUSE_CTES}
SELECT passport_num, count(DISTINCT client_id) AS clients, count(DISTINCT client_id) FILTER ({_IS_ACTIVE}) AS live_clients,
    count(DISTINCT (last_name, first_name, patronymic, date_of_birth)) AS identities,
    coalesce(passport_num IN (SELECT passport_num FROM blacklist), false) AS blacklisted
FROM clients WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING count(DISTINCT client_id) > 1"""
