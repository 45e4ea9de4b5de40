"""DuckDB SQL reference queries for the fraud analytics."""

from nightledger.queries.common_sql import (
    AS_OF_CTES,
    CITY_HOPS,
    WAREHOUSE_CTES,
    TIME_ORDER,
    normalize_card_sql,
    cast_money_sql,
    seconds_between_sql,
)

_WITH_CLAUSE = f"WITH RECURSIVE {WAREHOUSE_CTES}, {AS_OF_CTES}, events AS (FROM classified WHERE rule IS NOT NULL)"

FRAUD_DAILY_SUMMARY = f"""
{_WITH_CLAUSE}
SELECT ['day_rule', 'day', 'rule', 'all'][grouping(report_day, rule) + 1] AS grain, report_day, rule,
    count(*) AS event_count, count(DISTINCT client_id) AS clients, {cast_money_sql("sum(amt)")} AS total_amt
FROM (SELECT *, CAST(trans_date + INTERVAL 24 HOUR AS DATE) AS report_day FROM events)
GROUP BY CUBE (report_day, rule) HAVING count(*) > 0"""

FRAUD_TOP_CLIENTS = f"""
{_WITH_CLAUSE}
SELECT rule,
    CAST(row_number() OVER (PARTITION BY rule ORDER BY event_count DESC, total_amt DESC, client_id) AS INT) AS place,
    client_id, event_count, total_amt, last_event_dt
FROM (
    SELECT rule, client_id, count(*) AS event_count, {cast_money_sql("sum(amt)")} AS total_amt, max(trans_date) AS last_event_dt
    FROM events WHERE client_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 20"""

FRAUD_TERMINAL_RATES = f"""
{_WITH_CLAUSE}
SELECT terminal, count(*) AS transactions, count(rule) AS event_count, count(*) FILTER (rule > 2) AS sequence_events,
    count(rule) / count(*) AS event_rate,
    count(rule) / count(*) / nullif(sum(count(rule)) OVER () / sum(count(*)) OVER (), 0) AS lift
FROM classified WHERE terminal IS NOT NULL GROUP BY terminal"""

FRAUD_CASES = f"""
{_WITH_CLAUSE},
marked AS (
    SELECT *, coalesce(trans_date >= lag(trans_date) OVER w + INTERVAL 24 HOUR, true) AS opens
    FROM events WHERE client_id IS NOT NULL WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, tran_id))
SELECT client_id, case_no, min(trans_date) AS opened_at, max(trans_date) AS closed_at, count(*) AS event_count,
    list_sort(list(DISTINCT rule)) AS rules, {cast_money_sql("sum(amt)")} AS total_amt
FROM (
    SELECT *, CAST(count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY trans_date, tran_id) AS INT) AS case_no
    FROM marked)
GROUP BY client_id, case_no"""

AMOUNT_PROBE_CHAINS = f"""
{_WITH_CLAUSE},
marked AS (
    SELECT *, row_number() OVER w AS place,
        lag(oper_result) OVER w = 'REJECT' AND oper_result IN ('REJECT', 'SUCCESS') AND amt <= lag(amt) OVER w
            AND trans_date < lag(trans_date) OVER w + INTERVAL 20 MINUTE AS continues
    FROM resolved WHERE client_id IS NOT NULL WINDOW w AS (PARTITION BY client_id ORDER BY {TIME_ORDER}))
SELECT arg_min(tran_id, place) AS first_tran_id, arg_max(tran_id, place) AS last_tran_id, client_id,
    min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS tries, arg_min(amt, place) AS first_amt,
    arg_max(amt, place) AS last_amt, arg_max(oper_result, place) = 'SUCCESS' AS succeeded
FROM (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY client_id ORDER BY place) AS chain
    FROM marked)
GROUP BY client_id, chain HAVING count(*) >= 3"""

CITIES_WITHIN_HOUR = f"""
{_WITH_CLAUSE}
SELECT a.tran_id, a.client_id, a.trans_date, a.terminal_city AS city, count(*) AS companions,
    count(DISTINCT b.terminal_city) AS other_cities, min(b.trans_date) AS first_other_at
FROM resolved a JOIN resolved b ON b.client_id = a.client_id AND b.terminal_city != a.terminal_city
    AND b.trans_date >= a.trans_date AND b.trans_date < a.trans_date + INTERVAL 1 HOUR
GROUP BY ALL"""

CITY_HOP_ROUTES = f"""
{_WITH_CLAUSE}
SELECT city AS from_city, next_city AS to_city, count(*) AS hops, count(DISTINCT client_id) AS clients,
    min(gap_seconds) AS min_gap_seconds, median(gap_seconds) AS median_gap_seconds
FROM ({CITY_HOPS}) GROUP BY ALL"""

CARD_VELOCITY = f"""
{_WITH_CLAUSE}
SELECT tran_id, card_number, trans_date, count(*) OVER last_hour AS count_1h,
    count(*) FILTER (oper_result = 'REJECT') OVER last_hour AS rejects_1h, {cast_money_sql("sum(amt) OVER last_day")} AS amt_24h,
    {seconds_between_sql("max(trans_date) OVER earlier", "trans_date")} AS idle_seconds
FROM (SELECT *, {normalize_card_sql()} AS card_number, epoch_us(trans_date) AS tick FROM taken)
WHERE card_number IS NOT NULL AND trans_date IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_number ORDER BY tick RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
    last_day AS (PARTITION BY card_number ORDER BY tick RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
    earlier AS (PARTITION BY card_number ORDER BY tick RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

DAILY_TURNOVER = f"""
{_WITH_CLAUSE}
SELECT CAST(trans_date AS DATE) AS trans_day, terminal_city, terminal_type, oper_type, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    {cast_money_sql("sum(amt) FILTER (oper_result = 'SUCCESS')")} AS success_amt, count(DISTINCT card_number) AS cards
FROM located GROUP BY ALL"""

BLACKLIST_EXPOSURE = f"""
{_WITH_CLAUSE}
SELECT passport_num, listed_at, count(DISTINCT client_id) AS clients,
    count(*) FILTER (trans_date < listed_at) AS count_before,
    {cast_money_sql("sum(amt) FILTER (trans_date < listed_at)")} AS amt_before,
    count(*) FILTER (listed_at IS NULL OR trans_date >= listed_at) AS count_after,
    {cast_money_sql("sum(amt) FILTER (listed_at IS NULL OR trans_date >= listed_at)")} AS amt_after
FROM resolved JOIN (SELECT passport_num, min(entry_dt) AS listed_at FROM blacklist GROUP BY ALL) USING (passport_num)
WHERE oper_result = 'SUCCESS' GROUP BY ALL"""

EXPIRY_OUTLOOK = f"""
{_WITH_CLAUSE},
documents AS (
    SELECT 'passport' AS kind, client_id AS entity_key, client_id, passport_valid_to AS expires_at, account
    FROM bank_clients LEFT JOIN bank_accounts ON client = client_id
    UNION ALL SELECT 'contract', account, client, valid_to, account FROM bank_accounts)
SELECT kind, entity_key, client_id, expires_at, count(DISTINCT {normalize_card_sql("c.card_num")}) AS cards,
    count(DISTINCT tran_id) AS transactions
FROM documents LEFT JOIN bank_cards c USING (account) LEFT JOIN taken t ON {normalize_card_sql("t.card_num")} = {normalize_card_sql("c.card_num")}
WHERE expires_at >= DATE '2024-03-02' AND expires_at < DATE '2024-03-02' + 30 GROUP BY ALL"""

_CLIENT_EDGES = """
    SELECT a.client_id AS one, b.client_id AS other FROM clients a JOIN clients b USING (passport_num)
    UNION SELECT a.client_id, b.client_id FROM clients a JOIN clients b USING (phone)"""
_BLACKLISTED_CLIENTS_CTE = "sources AS (SELECT DISTINCT client_id FROM clients SEMI JOIN blacklist USING (passport_num))"

LINKED_CLIENT_GROUPS = f"""
{_WITH_CLAUSE}, {_BLACKLISTED_CLIENTS_CTE}, links AS (FROM ({_CLIENT_EDGES})),
reach AS (
    SELECT DISTINCT client_id, client_id AS origin FROM clients
    UNION SELECT other, origin FROM reach JOIN links ON one = client_id WHERE origin < other)
SELECT client_id, group_id, count(*) OVER w AS group_size,
    count(*) FILTER (client_id IN (FROM sources)) OVER w AS blacklisted_members
FROM (SELECT client_id, min(origin) AS group_id FROM reach GROUP BY ALL) WINDOW w AS (PARTITION BY group_id)"""

BLACKLIST_DISTANCE = f"""
{_WITH_CLAUSE}, {_BLACKLISTED_CLIENTS_CTE},
owners AS (SELECT account_num, client FROM accounts WHERE client IN (SELECT client_id FROM clients)),
links AS (FROM ({_CLIENT_EDGES} UNION SELECT a.client, b.client FROM owners a JOIN owners b USING (account_num))),
reach(client_id, hops, nearest_source) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM sources
    UNION ALL (
        SELECT other, min(hops) + 1, min(nearest_source) FROM reach JOIN links ON one = client_id
        WHERE other NOT IN (SELECT client_id FROM recurring.reach) GROUP BY other))
FROM reach"""

TERMINAL_RISK_SPREAD = f"""
WITH RECURSIVE uses AS (
    SELECT {normalize_card_sql()} AS card, terminal, coalesce(bool_or(fraud_label = 1), false) AS confirmed
    FROM fact_transactions WHERE card IS NOT NULL AND terminal IS NOT NULL GROUP BY ALL),
arcs AS (FROM (
    SELECT 'card' AS kind, card AS node_id, 'terminal' AS to_kind, terminal AS to_id, confirmed FROM uses
    UNION ALL SELECT 'terminal', terminal, 'card', card, false FROM uses)),
nodes AS (
    SELECT kind, node_id, count(*) AS degree,
        if(bool_or(confirmed), 1 / (SELECT count(DISTINCT card) FROM uses WHERE confirmed), 0) AS base
    FROM arcs GROUP BY kind, node_id),
scores AS (
    SELECT 0 AS step, kind, node_id, degree, base AS score FROM nodes
    UNION ALL (
        SELECT step + 1, n.kind, n.node_id, n.degree, 0.15 * n.base + 0.85 * sum(s.score / s.degree)
        FROM scores s JOIN arcs USING (kind, node_id) JOIN nodes n ON n.kind = to_kind AND n.node_id = to_id
        WHERE step < 20 GROUP BY step, n.kind, n.node_id, n.degree, n.base))
SELECT kind, node_id, score FROM scores WHERE step = 20"""

COMPROMISED_TERMINALS = f"""
WITH uses AS (
    SELECT {normalize_card_sql()} AS card, terminal, CAST(trans_date AS DATE) AS day, fraud_label FROM fact_transactions
    WHERE card IS NOT NULL AND trans_date IS NOT NULL),
counted AS (
    SELECT terminal, count(DISTINCT card) AS cards,
        count(DISTINCT card) FILTER (defrauded - day BETWEEN 1 AND 7) AS defrauded_cards
    FROM (SELECT *, min(day) FILTER (fraud_label = 1) OVER (PARTITION BY card) AS defrauded FROM uses)
    WHERE terminal IS NOT NULL GROUP BY ALL)
SELECT terminal, cards, defrauded_cards, cards * rate AS expected_cards,
    (defrauded_cards - expected_cards) / nullif(sqrt(expected_cards * (1 - rate)), 0) AS z_score
FROM (SELECT *, sum(defrauded_cards) OVER () / sum(cards) OVER () AS rate FROM counted)"""
