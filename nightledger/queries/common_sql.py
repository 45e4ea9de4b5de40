"""Common table expressions shared by the DuckDB reference queries.

They favour obvious correctness over performance: every lookup is a ranked join, and every sequence uses
a single window. The snapshot's tables are registered as views with the same names.
"""

from nightledger.model import ACCOUNTS, CARDS, CLIENTS, OPEN_END, TERMINALS, Entity
from nightledger.operators.rules import EVENT_TYPES

OPEN_END_SQL = f"TIMESTAMP '{OPEN_END}'"
TRANSACTION_COLUMNS_SQL = (
    "tran_id, trans_date, amt, card_num, oper_type, oper_result, terminal"
)
TIME_ORDER = "trans_date, tran_id, amt, card_num, oper_type, oper_result, terminal"
FULL_NAME_EXPR = "concat(last_name, ' ', first_name, ' ', patronymic)"
REPORT_FIELDS = f"""
    trans_date AS event_dt, passport_num AS passport, fio, phone,
    {list(EVENT_TYPES.values())}[rule] AS event_type, trans_date + INTERVAL 24 HOUR AS report_dt"""


def normalize_card_sql(column: str = "card_num") -> str:
    return f"nullif(trim({column}, ' '), '')"


def cast_money_sql(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(22, 2))"


def seconds_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def build_business_date_cte(business_date: str) -> str:
    return f"business AS (SELECT TIMESTAMP '{business_date}' AS dt)"


def build_as_of_lookup_sql(entity: Entity, lookup_query: str) -> str:
    """Build SQL that selects the effective version for each (``asked_key``, ``asked_at``) pair in ``lookup_query``."""
    join_key = (
        normalize_card_sql("v.card_num") if entity is CARDS else f"v.{entity.key}"
    )
    sort_columns = ("effective_from_dt", "effective_to_dt", *entity.attributes)
    order_by = ", ".join(f"v.{name} DESC NULLS LAST" for name in sort_columns)
    return f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({lookup_query}) AS q(asked_key, asked_at))
    JOIN {entity.name} v ON {join_key} = asked_key AND v.dlt_flg = 'N'
        AND v.effective_from_dt <= asked_at AND asked_at < v.effective_to_dt + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY asked_key, asked_at ORDER BY {order_by}) = 1"""


def _parse_timestamp_sql(column: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%' THEN {parsed} END"


def _build_raw_feed_sql(feed_name: str, file_prefix: str) -> str:
    date_digits = rf"regexp_extract(file_name, '^{file_prefix}_([0-9]{{8}})\.csv$', 1)"
    return f"""
    SELECT nullif(COLUMNS(*), '') AS "\\0",
        CASE WHEN {date_digits} NOT LIKE '%0000' THEN CAST(try_strptime({date_digits}, '%d%m%Y') AS DATE) END AS file_dt
    FROM landing_{feed_name}"""


LANDING_CTES = f"""
raw_transactions AS (
    SELECT *, {_parse_timestamp_sql("trans_date")} AS parsed_date,
        CASE WHEN regexp_full_match(amt, '-?[0-9]{{1,10}}(,[0-9]{{1,2}})?')
            THEN TRY_CAST(replace(amt, ',', '.') AS DECIMAL(12, 2)) END AS parsed_amt,
        trans_date IS NOT NULL AND parsed_date IS NULL AS bad_time,
        amt IS NOT NULL AND parsed_amt IS NULL AS bad_amount
    FROM ({_build_raw_feed_sql("transactions", "transactions")})),
parsed AS (
    SELECT tran_id, parsed_date AS trans_date, parsed_amt AS amt, card_num, oper_type, oper_result, terminal,
        file_name, file_dt
    FROM raw_transactions WHERE NOT bad_time AND NOT bad_amount),
raw_blacklist AS (
    SELECT *, {_parse_timestamp_sql("entry_dt")} AS parsed_dt, entry_dt IS NOT NULL AND parsed_dt IS NULL AS bad
    FROM ({_build_raw_feed_sql("blacklist", "passport_blacklist")})),
entries AS (
    SELECT parsed_dt AS entry_dt, passport AS passport_num, file_name, file_dt FROM raw_blacklist WHERE NOT bad),
raw_terminals AS ({_build_raw_feed_sql("terminals", "terminals")})"""

HISTORY_CTES = """
clients AS (FROM dim_clients_hist), accounts AS (FROM dim_accounts_hist),
cards AS (FROM dim_cards_hist), terminals AS (FROM dim_terminals_hist)"""

WAREHOUSE_CTES = f"""
{LANDING_CTES}, {HISTORY_CTES}, facts AS (FROM fact_transactions), blacklist AS (FROM entries), {build_business_date_cte("2024-02-26")}"""

DEDUP_CTE = f"""
taken AS (
    SELECT * FROM facts WHERE tran_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY {TIME_ORDER}, fraud_label) = 1)"""

RESOLVED_CTES = f"""
located AS (
    SELECT t.*, {normalize_card_sql("t.card_num")} AS card_number, v.terminal_id, v.terminal_type, v.terminal_city
    FROM taken t LEFT JOIN ({build_as_of_lookup_sql(TERMINALS, "SELECT terminal, trans_date FROM taken")}) v
        ON asked_key = t.terminal AND asked_at = t.trans_date),
with_card AS (
    SELECT t.*, v.effective_from_dt AS card_since, v.account_num AS card_account
    FROM located t LEFT JOIN ({build_as_of_lookup_sql(CARDS, "SELECT card_number, trans_date FROM located")}) v
        ON asked_key = t.card_number AND asked_at = t.trans_date),
with_account AS (
    SELECT t.*, v.account_num, v.valid_to, v.client
    FROM with_card t LEFT JOIN ({build_as_of_lookup_sql(ACCOUNTS, "SELECT card_account, trans_date FROM with_card")}) v
        ON asked_key = t.card_account AND asked_at = t.trans_date),
resolved AS (
    SELECT t.*, v.client_id, v.passport_num, v.passport_valid_to, v.phone, {FULL_NAME_EXPR} AS fio,
        coalesce(v.passport_num IN (SELECT passport_num FROM blacklist), false) AS blacklisted
    FROM with_account t LEFT JOIN ({build_as_of_lookup_sql(CLIENTS, "SELECT client, trans_date FROM with_account")}) v
        ON asked_key = t.client AND asked_at = t.trans_date)"""

LAG_LEAD_COLUMNS = """
    lead(tran_id) OVER w AS next_tran_id, lead(terminal_city) OVER w AS next_terminal_city,
    lead(trans_date) OVER w AS next_trans_date, lag(oper_result) OVER w AS prev_oper_result,
    lag(amt) OVER w AS prev_amt, lag(trans_date, 2) OVER w AS before_prev_date,
    lag(oper_result, 2) OVER w AS before_prev_result, lag(amt, 2) OVER w AS before_prev_amt"""

NEIGHBOURS_CTE = f"""
neighboured AS (
    (SELECT *, {LAG_LEAD_COLUMNS} FROM resolved WHERE client_id IS NOT NULL
        WINDOW w AS (PARTITION BY client_id ORDER BY {TIME_ORDER}))
    UNION ALL BY NAME SELECT * FROM resolved WHERE client_id IS NULL)"""


def classified(as_of_expr: str = "(SELECT dt FROM business)") -> str:
    return f"""
flagged AS (
    SELECT *,
        CASE WHEN terminal_city != next_terminal_city
            THEN {seconds_between_sql("trans_date", "next_trans_date")} END AS hop_seconds,
        CASE WHEN oper_result = 'SUCCESS' AND prev_oper_result = 'REJECT' AND before_prev_result = 'REJECT'
            AND before_prev_amt >= prev_amt AND prev_amt >= amt
            THEN {seconds_between_sql("before_prev_date", "trans_date")} END AS probe_seconds,
        coalesce(blacklisted OR passport_valid_to < {as_of_expr}, false) AS passport_hit,
        coalesce(valid_to < {as_of_expr}, true) AS contract_hit,
        coalesce(hop_seconds < 3600, false) AS city_hit,
        coalesce(probe_seconds < 1200, false) AS probe_hit
    FROM neighboured),
classified AS (
    SELECT *,
        CASE WHEN passport_hit THEN 1 WHEN contract_hit THEN 2 WHEN city_hit THEN 3 WHEN probe_hit THEN 4 END AS rule
    FROM flagged)"""


AS_OF_CTES = f"{DEDUP_CTE}, {RESOLVED_CTES}, {NEIGHBOURS_CTE}, {classified()}"

ALL_VERSIONS_CTES = f"""
joined AS (
    SELECT t.fact_no, t.tran_id, t.trans_date, t.amt, t.oper_result, t.card_num, m.terminal_id, m.terminal_city,
        a.account_num, a.valid_to, k.client_id, k.last_name, k.first_name, k.patronymic, k.passport_num,
        k.passport_valid_to, k.phone, b.entry_dt AS psbl_entry_dt, b.passport_num AS psbl_passport_num,
        {FULL_NAME_EXPR} AS fio, b.passport_num IS NOT NULL AS blacklisted
    FROM (SELECT *, row_number() OVER () AS fact_no FROM facts) t
    LEFT JOIN terminals m ON m.terminal_id = t.terminal
    LEFT JOIN cards c ON {normalize_card_sql("c.card_num")} = {normalize_card_sql("t.card_num")}
    LEFT JOIN accounts a ON a.account_num = c.account_num
    LEFT JOIN clients k ON k.client_id = a.client
    LEFT JOIN blacklist b ON b.passport_num = k.passport_num),
neighboured AS (
    SELECT *, {LAG_LEAD_COLUMNS} FROM joined
    WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, tran_id, amt, oper_result, terminal_city, valid_to,
        passport_num, passport_valid_to, fio, phone)),
{classified()}"""

EVENTS = f"SELECT tran_id, client_id, rule, {REPORT_FIELDS} FROM classified WHERE rule IS NOT NULL"
REPORT = f"SELECT {REPORT_FIELDS} FROM classified WHERE rule IS NOT NULL"
CITY_HOPS = """
SELECT tran_id, client_id, trans_date, terminal_city AS city, next_tran_id, next_terminal_city AS next_city,
    hop_seconds AS gap_seconds
FROM classified WHERE city_hit"""
AMOUNT_PROBES = """
SELECT tran_id, client_id, trans_date, before_prev_amt AS first_amt, prev_amt AS second_amt, amt,
    probe_seconds AS span_seconds
FROM classified WHERE probe_hit"""
