"""DuckDB SQL that computes each streaming job's final result in a single batch over all landed rows."""

from nightledger.queries.common_sql import (
    AMOUNT_PROBES,
    AS_OF_CTES,
    CITY_HOPS,
    EVENTS,
    HISTORY_CTES,
    LANDING_CTES,
    NEIGHBOURS_CTE,
    RESOLVED_CTES,
    TRANSACTION_COLUMNS_SQL,
    WAREHOUSE_CTES,
    build_business_date_cte,
    classified,
    cast_money_sql,
)
from nightledger.queries.loading_sql import SYNC_TERMINALS_HISTORY

_DIFFERENT_ROWS = f"""
WITH {WAREHOUSE_CTES}, taken AS (SELECT DISTINCT {TRANSACTION_COLUMNS_SQL} FROM parsed), {RESOLVED_CTES}, {NEIGHBOURS_CTE}, {classified()}"""

STREAM_LOAD_TRANSACTIONS = f"WITH {LANDING_CTES} SELECT {TRANSACTION_COLUMNS_SQL}, file_name, file_dt AS batch_dt FROM parsed"

STREAM_DEDUP_TRANSACTIONS = f"WITH {LANDING_CTES} SELECT {TRANSACTION_COLUMNS_SQL} FROM parsed EXCEPT SELECT {TRANSACTION_COLUMNS_SQL} FROM fact_transactions"

STREAM_TERMINAL_HISTORY = SYNC_TERMINALS_HISTORY

STREAM_DOCUMENT_ALERTS = f"""
WITH {WAREHOUSE_CTES}, taken AS (FROM parsed WHERE file_dt IS NOT NULL), {RESOLVED_CTES}
SELECT tran_id, file_dt AS business_dt, trans_date AS event_dt,
    CASE WHEN blacklisted OR passport_valid_to < file_dt THEN 1
        WHEN coalesce(valid_to < file_dt, true) THEN 2 END AS rule,
    client_id, passport_num AS passport, phone
FROM resolved WHERE rule IS NOT NULL"""

STREAM_CITY_HOPS = f"{_DIFFERENT_ROWS} {CITY_HOPS}"

STREAM_AMOUNT_PROBES = f"{_DIFFERENT_ROWS} {AMOUNT_PROBES}"

STREAM_REJECT_WINDOWS = f"""
WITH {LANDING_CTES}
SELECT terminal, window_start, count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
    {cast_money_sql("sum(amt) FILTER (oper_result = 'REJECT')")} AS rejected_amt
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(unnest([0, 10])) AS window_start
    FROM parsed WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
GROUP BY ALL HAVING rejects >= 2"""

STREAM_BLACKLIST_MATCHES = f"""
{_DIFFERENT_ROWS}
SELECT DISTINCT tran_id, trans_date, client_id, passport_num, entry_dt,
    coalesce(entry_dt <= trans_date, false) AS listed_before
FROM resolved JOIN blacklist USING (passport_num) WHERE tran_id IS NOT NULL"""

STREAM_FRAUD_REPORT = f"""
WITH {LANDING_CTES}, {HISTORY_CTES}, blacklist AS (FROM entries), {build_business_date_cte("2024-03-02")},
facts AS (FROM fact_transactions UNION ALL SELECT {TRANSACTION_COLUMNS_SQL}, NULL FROM parsed), {AS_OF_CTES}
{EVENTS}"""
