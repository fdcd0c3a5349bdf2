"""Reference SQL of the fraud rules, for checking the Spark plans.

Plain SQL over the input tables (txn_feed, terminal_feed, blacklist_feed,
client_snapshot, account_snapshot, card_snapshot registered as views), written
the straightforward way: the city rule as a self-join over all pairs and the
amount-guessing rule as a recursion over chains. They are slow by design and
meant for small data; the Spark plans in :mod:`cardwatch.plans.rules` compute
the same rows without pairs or recursion.
"""

# Shared building blocks: transactions one per id, owners from the latest
# extracts, terminal cities from the latest file listing each terminal.
_BASE = """
tx AS (
  SELECT DISTINCT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
  FROM txn_feed
),
cards AS (
  SELECT trim(card_num) AS card_key, account FROM card_snapshot
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM card_snapshot)
),
accounts AS (
  SELECT account, valid_to, client FROM account_snapshot
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshot)
),
clients AS (
  SELECT client_id, passport_num, passport_valid_to, phone,
         coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio
  FROM client_snapshot
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM client_snapshot)
),
owners AS (
  SELECT c.card_key, a.valid_to, cl.client_id, cl.passport_num, cl.passport_valid_to, cl.phone, cl.fio
  FROM cards c JOIN accounts a ON a.account = c.account JOIN clients cl ON cl.client_id = a.client
),
bl AS (SELECT DISTINCT passport, date FROM blacklist_feed),
term_files AS (
  SELECT DISTINCT terminal_id, terminal_city,
         strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%d%m%Y') AS file_date
  FROM terminal_feed WHERE terminal_id IS NOT NULL
),
cities AS (
  SELECT terminal_id, terminal_city FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY file_date DESC) AS rn FROM term_files
  ) WHERE rn = 1
)
"""

_REPORT_DT = "TIMESTAMP '2026-03-29 00:00:00'"

_PASSPORT = f"""
SELECT t.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'Заблокированный или просроченный паспорт' AS event_type, {_REPORT_DT} AS report_dt
FROM tx t JOIN owners o ON trim(t.card_num) = o.card_key
JOIN bl ON bl.passport = o.passport_num
WHERE CAST(bl.date AS TIMESTAMP) <= t.transaction_date
   OR CAST(o.passport_valid_to AS TIMESTAMP) <= t.transaction_date
"""

_INVALID_CONTRACT = f"""
SELECT t.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'Недействующий договор' AS event_type, {_REPORT_DT} AS report_dt
FROM tx t JOIN owners o ON trim(t.card_num) = o.card_key
WHERE CAST(o.valid_to AS TIMESTAMP) <= t.transaction_date
"""

FRAUD_PASSPORT_SQL = f"WITH {_BASE} {_PASSPORT}"

FRAUD_PASSPORT_INCLUDE_UNLISTED_EXPIRED_SQL = f"""
WITH {_BASE}
{_PASSPORT}
UNION ALL
SELECT t.transaction_date, o.passport_num, o.fio, o.phone,
       'Заблокированный или просроченный паспорт', {_REPORT_DT}
FROM tx t JOIN owners o ON trim(t.card_num) = o.card_key
WHERE CAST(o.passport_valid_to AS TIMESTAMP) <= t.transaction_date
  AND o.passport_num NOT IN (SELECT passport FROM bl WHERE passport IS NOT NULL)
"""

FRAUD_PASSPORT_ONE_ROW_PER_TRANSACTION_SQL = f"""
WITH {_BASE}
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM (
  SELECT t.transaction_id, t.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
         'Заблокированный или просроченный паспорт' AS event_type, {_REPORT_DT} AS report_dt,
         row_number() OVER (PARTITION BY t.transaction_id) AS r
  FROM tx t JOIN owners o ON trim(t.card_num) = o.card_key
  JOIN bl ON bl.passport = o.passport_num
  WHERE CAST(bl.date AS TIMESTAMP) <= t.transaction_date
     OR CAST(o.passport_valid_to AS TIMESTAMP) <= t.transaction_date
) WHERE r = 1
"""

DISTINCT_HITS_SQL = f"WITH {_BASE} SELECT DISTINCT * FROM ({_PASSPORT})"

FRAUD_INVALID_CONTRACT_SQL = f"WITH {_BASE} {_INVALID_CONTRACT}"

FRAUD_INVALID_CONTRACT_THROUGH_LAST_DAY_SQL = f"""
WITH {_BASE}
SELECT t.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'Недействующий договор' AS event_type, {_REPORT_DT} AS report_dt
FROM tx t JOIN owners o ON trim(t.card_num) = o.card_key
WHERE CAST(t.transaction_date AS DATE) > o.valid_to
"""

BAND_SELF_JOIN_SQL = f"""
WITH {_BASE},
located AS (
  SELECT t.transaction_id, t.transaction_date, o.passport_num, c.terminal_city
  FROM tx t JOIN owners o ON trim(t.card_num) = o.card_key JOIN cities c ON c.terminal_id = t.terminal
  WHERE o.passport_num IS NOT NULL AND c.terminal_city IS NOT NULL
)
SELECT a.transaction_id, a.passport_num, count(*) AS partners
FROM located a JOIN located b
  ON a.passport_num = b.passport_num AND a.terminal_city <> b.terminal_city
 AND abs(epoch_us(a.transaction_date) - epoch_us(b.transaction_date)) <= 3600000000
GROUP BY a.transaction_id, a.passport_num
"""
