"""DuckDB SQL reference queries for the reports and individual fraud rules."""

from nightledger.queries.common_sql import (
    ALL_VERSIONS_CTES,
    AMOUNT_PROBES,
    AS_OF_CTES,
    CITY_HOPS,
    EVENTS,
    REPORT,
    WAREHOUSE_CTES,
    build_business_date_cte,
    normalize_card_sql,
    cast_money_sql,
)

_CLASSIC_WITH_CLAUSE = f"WITH {WAREHOUSE_CTES}, {ALL_VERSIONS_CTES}"
_CORRECTED_WITH_CLAUSE = f"WITH {WAREHOUSE_CTES}, {AS_OF_CTES}"

ENRICH_TRANSACTIONS = (
    f"{_CLASSIC_WITH_CLAUSE} SELECT * EXCLUDE (fact_no, fio, blacklisted) FROM joined"
)

FRAUD_REPORT = f"{_CLASSIC_WITH_CLAUSE} {REPORT}"

EXPORT_REPORT = f"""
WITH {WAREHOUSE_CTES}
SELECT * REPLACE (nullif(passport, '') AS passport, nullif(phone, '') AS phone)
FROM ((WITH {ALL_VERSIONS_CTES} {REPORT}) UNION ALL (WITH {build_business_date_cte("2024-02-27")}, {ALL_VERSIONS_CTES} {REPORT}))"""

JOIN_FANOUT = f"""
{_CLASSIC_WITH_CLAUSE}
SELECT card_number, count(*) AS transactions, CAST(sum(factor) AS BIGINT) AS joined_rows, max(factor) AS max_factor
FROM (SELECT fact_no, {normalize_card_sql()} AS card_number, count(*) AS factor FROM joined GROUP BY ALL)
GROUP BY card_number HAVING max(factor) > 1"""

ENRICH_AS_OF = f"""
{_CORRECTED_WITH_CLAUSE}
SELECT tran_id, trans_date, amt, oper_result, card_number, terminal_id, terminal_city, account_num, valid_to,
    client_id, passport_num, passport_valid_to, phone, blacklisted
FROM resolved"""

TRANSACTION_NEIGHBOURS = f"""
{_CORRECTED_WITH_CLAUSE}
SELECT tran_id, client_id, trans_date, next_terminal_city, next_trans_date, prev_oper_result, prev_amt,
    before_prev_date, before_prev_result, before_prev_amt
FROM neighboured"""

FRAUD_REPORT_AS_OF = f"{_CORRECTED_WITH_CLAUSE} {EVENTS}"

REPORT_COMPARISON = f"""
SELECT tran_id, rule, coalesce(original, 0) AS original_rows, coalesce(corrected, 0) AS corrected_rows
FROM ({_CLASSIC_WITH_CLAUSE} SELECT tran_id, rule, count(*) AS original FROM classified GROUP BY ALL)
FULL JOIN ({_CORRECTED_WITH_CLAUSE} SELECT tran_id, rule, count(*) AS corrected FROM classified GROUP BY ALL) USING (tran_id, rule)
WHERE tran_id IS NOT NULL AND rule IS NOT NULL AND original_rows != corrected_rows"""

RULE_PASSPORT = f"""
{_CORRECTED_WITH_CLAUSE}
SELECT tran_id, trans_date, client_id, passport_num, blacklisted,
    coalesce(passport_valid_to < (SELECT dt FROM business), false) AS expired
FROM resolved WHERE blacklisted OR expired"""

RULE_CONTRACT = f"""
{_CORRECTED_WITH_CLAUSE}
SELECT tran_id, trans_date, card_number, account_num, valid_to,
    CASE WHEN card_since IS NULL THEN 'no_card' WHEN account_num IS NULL THEN 'no_account'
        WHEN valid_to IS NULL THEN 'no_end_date' WHEN valid_to < (SELECT dt FROM business) THEN 'expired' END AS reason
FROM resolved WHERE reason IS NOT NULL"""

RULE_CITY_HOP = f"{_CORRECTED_WITH_CLAUSE} {CITY_HOPS}"

RULE_AMOUNT_PROBE = f"{_CORRECTED_WITH_CLAUSE} {AMOUNT_PROBES}"

RULE_OVERLAP = f"""
{_CORRECTED_WITH_CLAUSE}
SELECT passport_hit, contract_hit, city_hit, probe_hit, count(*) AS transactions, {cast_money_sql("sum(amt)")} AS total_amt
FROM classified GROUP BY ALL"""

RULE_THRESHOLD_SWEEP = f"""
{_CORRECTED_WITH_CLAUSE},
spans AS (
    SELECT 3 AS rule, client_id, hop_seconds AS span FROM classified
    UNION ALL SELECT 4, client_id, probe_seconds FROM classified),
grid AS (SELECT rule, unnest([5, 10, 20, 30, 60, 120, 240, 1440]) AS limit_minutes FROM (VALUES (3), (4)) r(rule))
SELECT grid.rule, limit_minutes, count(span) AS hits, count(DISTINCT client_id) AS clients
FROM grid LEFT JOIN spans ON spans.rule = grid.rule AND span < 60 * limit_minutes GROUP BY ALL"""

RULE_BACKTEST = f"""
{_CORRECTED_WITH_CLAUSE},
listed AS (
    SELECT fraud_label, unnest([
        if(passport_hit, 'passport', NULL), if(contract_hit, 'contract', NULL), if(city_hit, 'city_hop', NULL),
        if(probe_hit, 'amount_probe', NULL), if(rule IS NOT NULL, 'any', NULL)]) AS listed_by
    FROM classified)
SELECT rule_name, count(listed_by) AS hits, count(*) FILTER (fraud_label IN (0, 1)) AS reviewed_hits,
    count(*) FILTER (fraud_label = 1) AS confirmed_hits,
    confirmed_hits / nullif(reviewed_hits, 0) AS hit_precision,
    confirmed_hits / (SELECT nullif(count(*), 0) FROM taken WHERE fraud_label = 1) AS hit_recall
FROM (SELECT unnest(['passport', 'contract', 'city_hop', 'amount_probe', 'any']) AS rule_name)
LEFT JOIN listed ON listed_by = rule_name GROUP BY rule_name"""
