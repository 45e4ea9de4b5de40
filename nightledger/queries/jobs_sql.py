"""DuckDB SQL reference queries for the end-to-end jobs."""

from nightledger.model import BANK_ENTITIES
from nightledger.queries import loading_sql
from nightledger.queries.common_sql import (
    ALL_VERSIONS_CTES,
    AS_OF_CTES,
    EVENTS,
    HISTORY_CTES,
    LANDING_CTES,
    LAG_LEAD_COLUMNS,
    REPORT,
    RESOLVED_CTES,
    TRANSACTION_COLUMNS_SQL,
    TIME_ORDER,
    classified,
)

_HAS_BUSINESS_DATE = "(SELECT dt FROM business) IS NOT NULL"

FIRST_NIGHT_CTES = f"""
WITH RECURSIVE {LANDING_CTES}, {loading_sql.SOURCE_CTES},
business AS (SELECT CAST(min(file_dt) AS TIMESTAMP) AS dt FROM raw_terminals),
{loading_sql.build_terminal_list_ctes("file_dt = (SELECT dt FROM business)")},
{", ".join(map(loading_sql.classic_load, BANK_ENTITIES))}, {loading_sql.CLASSIC_TERMINAL_CTES},
facts AS (FROM fact_transactions UNION ALL SELECT {TRANSACTION_COLUMNS_SQL}, NULL FROM parsed WHERE file_dt = (SELECT dt FROM business)),
blacklist AS (FROM entries WHERE file_dt = (SELECT dt FROM business)),
{ALL_VERSIONS_CTES}"""

NIGHTLY_RUN = f"{FIRST_NIGHT_CTES} {REPORT} AND {_HAS_BUSINESS_DATE}"

NIGHTLY_RESTART = f"""
{FIRST_NIGHT_CTES},
counts(table_name, stored, loaded) AS (VALUES
    ('clients', (SELECT count(*) FROM dim_clients_hist), (SELECT count(*) FROM clients)),
    ('accounts', (SELECT count(*) FROM dim_accounts_hist), (SELECT count(*) FROM accounts)),
    ('cards', (SELECT count(*) FROM dim_cards_hist), (SELECT count(*) FROM cards)),
    ('terminals', (SELECT count(*) FROM dim_terminals_hist), (SELECT count(*) FROM terminals)),
    ('transactions', (SELECT count(*) FROM fact_transactions), (SELECT count(*) FROM facts)),
    ('blacklist', 0, (SELECT count(*) FROM blacklist)),
    ('report', 0, (SELECT count(rule) FROM classified)))
SELECT 'stopped' AS moment, table_name, stored AS row_count FROM counts
UNION ALL SELECT 'restarted', table_name, if({_HAS_BUSINESS_DATE}, loaded, stored) FROM counts"""

CATCH_UP_RUN = f"""
WITH RECURSIVE {LANDING_CTES}, {loading_sql.SOURCE_CTES}, {loading_sql.build_terminal_list_ctes()},
business AS (SELECT max(dt) AS dt FROM nights),
{", ".join(map(loading_sql.corrected_load, BANK_ENTITIES))}, {loading_sql.CORRECTED_TERMINAL_CTES}, {loading_sql.INSERTED_CTE},
facts AS (FROM fact_transactions UNION ALL SELECT {TRANSACTION_COLUMNS_SQL}, NULL FROM inserted),
blacklist AS (FROM entries),
{AS_OF_CTES}
{EVENTS} AND {_HAS_BUSINESS_DATE}"""

FRAUD_REPORT_INCREMENTAL = f"""
WITH {LANDING_CTES}, {HISTORY_CTES}, blacklist AS (FROM entries),
taken AS (
    FROM (FROM fact_transactions UNION ALL BY NAME SELECT {TRANSACTION_COLUMNS_SQL}, file_dt FROM parsed WHERE file_dt IS NOT NULL)
    WHERE tran_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY file_dt NULLS FIRST, {TIME_ORDER}) = 1),
{RESOLVED_CTES},
nightly AS (
    SELECT t.* EXCLUDE (blacklisted), business_dt,
        EXISTS (FROM entries e WHERE e.passport_num = t.passport_num AND e.file_dt <= business_dt) AS blacklisted
    FROM resolved t JOIN (SELECT DISTINCT file_dt AS business_dt FROM raw_transactions) ON
        business_dt >= coalesce(t.file_dt, DATE '0001-01-01')),
neighboured AS (
    (SELECT *, {LAG_LEAD_COLUMNS} FROM nightly WHERE client_id IS NOT NULL
        WINDOW w AS (PARTITION BY business_dt, client_id ORDER BY {TIME_ORDER}))
    UNION ALL BY NAME SELECT * FROM nightly WHERE client_id IS NULL),
{classified("business_dt")}
SELECT tran_id, business_dt, rule, client_id, trans_date AS event_dt FROM classified WHERE rule IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY business_dt) = 1"""
