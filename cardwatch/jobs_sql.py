"""Reference SQL of the jobs in :mod:`cardwatch.jobs`, for checking them.

Each constant is plain SQL over the input tables registered as views under
their names (txn_feed, terminal_feed, blacklist_feed, client_snapshot,
account_snapshot, card_snapshot) and states what its job returns. The fraud
rules' SQL is in :mod:`cardwatch.plans.rules_sql`.
"""

from cardwatch.plans.rules_sql import _BASE

# Cleaned amount of the feed's text, as decimal(18,2).
_AMT = "CAST(regexp_replace(replace(amount, ',', '.'), '[^0-9.]', '', 'g') AS DECIMAL(18,2))"
# Business date written as DDMMYYYY in a file name.
_FILE_DATE = "CAST(strptime(regexp_extract({c}, '([0-9]{{8}})', 1), '%d%m%Y') AS DATE)"
_LATEST_CLIENTS = ("SELECT * FROM client_snapshot WHERE snapshot_date = "
                   "(SELECT max(snapshot_date) FROM client_snapshot)")

JOIN_CARD_OWNER_SQL = f"""
WITH {_BASE}
SELECT t.transaction_id, o.card_key, a.account, o.client_id, o.passport_num
FROM tx t JOIN cards c ON c.card_key = trim(t.card_num)
JOIN accounts a ON a.account = c.account
JOIN owners o ON o.card_key = c.card_key AND o.client_id = a.client
"""

JOIN_TERMINAL_CITY_SQL = f"""
WITH {_BASE}
SELECT t.transaction_id, t.terminal, c.terminal_city FROM tx t JOIN cities c ON c.terminal_id = t.terminal
"""

JOIN_BLACKLIST_SQL = f"""
WITH {_BASE}
SELECT t.transaction_id, o.passport_num, bl.date AS entry_dt
FROM tx t JOIN owners o ON o.card_key = trim(t.card_num) JOIN bl ON bl.passport = o.passport_num
WHERE CAST(bl.date AS TIMESTAMP) <= t.transaction_date
"""

SEMI_JOIN_KNOWN_CARDS_SQL = f"""
WITH {_BASE}
SELECT transaction_id, card_num FROM tx WHERE trim(card_num) IN (SELECT card_key FROM cards)
"""

GROUP_CLIENT_CARDS_SQL = """
SELECT DISTINCT cl.client_id, c.card_num
FROM card_snapshot c
JOIN account_snapshot a ON a.snapshot_date = c.snapshot_date AND a.account = c.account
JOIN client_snapshot cl ON cl.snapshot_date = c.snapshot_date AND cl.client_id = a.client
"""

ROW_NUMBER_PER_CARD_SQL = f"""
WITH {_BASE}
SELECT trim(card_num) AS card_key, transaction_id,
       row_number() OVER (PARTITION BY trim(card_num) ORDER BY transaction_date, transaction_id) AS rn
FROM tx
"""

LAST_ROW_PER_CHAIN_SQL = f"""
WITH {_BASE}
SELECT card_key, transaction_id, transaction_date FROM (
  SELECT trim(card_num) AS card_key, transaction_id, transaction_date,
         row_number() OVER (PARTITION BY trim(card_num)
                            ORDER BY transaction_date DESC, transaction_id DESC) AS r
  FROM tx WHERE card_num IS NOT NULL
) WHERE r = 1
"""

ABS_EPOCH_DIFF_SQL = f"""
WITH {_BASE},
o AS (
  SELECT transaction_id, transaction_date,
         lag(transaction_date) OVER (PARTITION BY trim(card_num)
                                     ORDER BY transaction_date, transaction_id) AS prev_ts
  FROM tx
)
SELECT transaction_id, abs(epoch_us(transaction_date) - epoch_us(prev_ts)) / 1000000.0 AS gap_seconds
FROM o WHERE prev_ts IS NOT NULL
"""

WITHIN_INTERVAL_SQL = f"""
WITH {_BASE},
o AS (
  SELECT transaction_id, transaction_date,
         lead(transaction_date) OVER (PARTITION BY trim(card_num)
                                      ORDER BY transaction_date, transaction_id) AS next_ts
  FROM tx
)
SELECT transaction_id, (epoch_us(next_ts) - epoch_us(transaction_date)) <= 1200000000 AS within_20m
FROM o WHERE next_ts IS NOT NULL
"""

FILTER_SINCE_WATERMARK_SQL = f"""
WITH {_BASE}
SELECT transaction_id, transaction_date FROM tx WHERE transaction_date >= TIMESTAMP '2026-03-15 00:00:00'
"""

FILTER_PAST_VALIDITY_SQL = """
SELECT account, valid_to FROM account_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshot)
  AND CAST(valid_to AS TIMESTAMP) <= TIMESTAMP '2026-03-15 00:00:00'
"""

CLEAN_NUMERIC_SQL = f"""
SELECT DISTINCT amount AS amount_text, {_AMT} AS amount FROM txn_feed WHERE amount IS NOT NULL
"""

DATE_FROM_PATH_SQL = f"""
SELECT source_file, {_FILE_DATE.format(c='source_file')} AS business_date FROM (
  SELECT source_file FROM txn_feed UNION SELECT source_file FROM terminal_feed
  UNION SELECT source_file FROM blacklist_feed
)
"""

DATE_TO_TIMESTAMP_SQL = f"""
SELECT DISTINCT {_FILE_DATE.format(c='source_file')} AS business_date,
       CAST({_FILE_DATE.format(c='source_file')} AS TIMESTAMP) AS watermark_ts
FROM txn_feed
"""

TRIM_CARD_KEY_SQL = """
SELECT card_num, trim(card_num) AS card_key FROM (
  SELECT card_num FROM txn_feed UNION SELECT card_num FROM card_snapshot
) WHERE card_num IS NOT NULL
"""

CONCAT_FULL_NAME_SQL = f"""
SELECT client_id, coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio
FROM ({_LATEST_CLIENTS})
"""

COALESCE_EFFECTIVE_DATE_SQL = f"""
SELECT client_id, coalesce(CAST(update_dt AS DATE), DATE '1800-01-01') AS effective_from
FROM ({_LATEST_CLIENTS})
"""

REJECT_INDICATOR_SQL = """
SELECT oper_result, CAST(CASE WHEN oper_result = 'REJECT' THEN 1 ELSE 0 END AS INTEGER) AS is_reject
FROM (SELECT DISTINCT oper_result FROM txn_feed)
"""

SCAN_TABLE_SNAPSHOT_SQL = f"""
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to,
       phone, create_dt, update_dt
FROM ({_LATEST_CLIENTS})
"""

IS_TABLE_EMPTY_SQL = """
SELECT 'txn_feed' AS table_name, NOT EXISTS (SELECT 1 FROM txn_feed) AS is_empty
UNION ALL SELECT 'terminal_feed', NOT EXISTS (SELECT 1 FROM terminal_feed)
UNION ALL SELECT 'blacklist_feed', NOT EXISTS (SELECT 1 FROM blacklist_feed)
UNION ALL SELECT 'client_snapshot', NOT EXISTS (SELECT 1 FROM client_snapshot)
UNION ALL SELECT 'account_snapshot', NOT EXISTS (SELECT 1 FROM account_snapshot)
UNION ALL SELECT 'card_snapshot', NOT EXISTS (SELECT 1 FROM card_snapshot)
"""

UNION_DISTINCT_SQL = f"""
SELECT passport FROM blacklist_feed WHERE passport IS NOT NULL
UNION
SELECT passport_num FROM ({_LATEST_CLIENTS})
WHERE passport_valid_to <= DATE '2026-03-28' AND passport_num IS NOT NULL
"""

UNION_ALL_SQL = """
SELECT 'clients' AS source, client_id AS bkey, snapshot_date, update_dt FROM client_snapshot
UNION ALL SELECT 'accounts', account, snapshot_date, update_dt FROM account_snapshot
UNION ALL SELECT 'cards', card_num, snapshot_date, update_dt FROM card_snapshot
"""

ANTI_JOIN_NEW_KEYS_SQL = f"""
SELECT client_id, update_dt FROM ({_LATEST_CLIENTS}) n
WHERE client_id NOT IN (
  SELECT client_id FROM client_snapshot
  WHERE snapshot_date < (SELECT max(snapshot_date) FROM client_snapshot)
)
"""

DETECT_CHANGED_ROWS_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM client_snapshot ORDER BY 1 DESC LIMIT 2),
n AS (SELECT * FROM client_snapshot WHERE snapshot_date = (SELECT max(snapshot_date) FROM d)),
h AS (SELECT * FROM client_snapshot WHERE snapshot_date = (SELECT min(snapshot_date) FROM d))
SELECT n.client_id, n.update_dt FROM n JOIN h ON h.client_id = n.client_id
WHERE coalesce(n.last_name <> h.last_name, false) OR coalesce(n.first_name <> h.first_name, false)
   OR coalesce(n.patronymic <> h.patronymic, false) OR coalesce(n.date_of_birth <> h.date_of_birth, false)
   OR coalesce(n.passport_num <> h.passport_num, false)
   OR coalesce(n.passport_valid_to <> h.passport_valid_to, false)
   OR coalesce(n.phone <> h.phone, false)
"""

_MAPPED = f"""
SELECT transaction_id AS trans_id, transaction_date AS trans_date, card_num, oper_type, {_AMT} AS amt,
       oper_result, terminal, {_FILE_DATE.format(c='source_file')} AS file_date
FROM txn_feed
"""

ANTI_JOIN_NEW_ROWS_SQL = f"""
WITH m AS ({_MAPPED})
SELECT DISTINCT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal FROM m b
WHERE b.file_date > DATE '2026-03-14'
  AND NOT EXISTS (
    SELECT 1 FROM m f WHERE f.file_date <= DATE '2026-03-14'
      AND f.trans_id IS NOT DISTINCT FROM b.trans_id AND f.trans_date IS NOT DISTINCT FROM b.trans_date
      AND f.card_num IS NOT DISTINCT FROM b.card_num AND f.oper_type IS NOT DISTINCT FROM b.oper_type
      AND f.amt IS NOT DISTINCT FROM b.amt AND f.oper_result IS NOT DISTINCT FROM b.oper_result
      AND f.terminal IS NOT DISTINCT FROM b.terminal)
"""

PROJECT_MAPPING_SQL = """
SELECT transaction_id AS trans_id, transaction_date AS trans_date, card_num, oper_type, amount AS amt,
       oper_result, terminal FROM txn_feed
"""

PREPARE_FEED_SQL = f"""
SELECT transaction_id, transaction_date, {_AMT} AS amount, card_num, oper_type, oper_result, terminal
FROM txn_feed
"""

ADD_FILE_DATE_SQL = f"""
SELECT terminal_id, terminal_type, terminal_city, terminal_address, source_file,
       {_FILE_DATE.format(c='source_file')} AS date
FROM terminal_feed
"""

DROP_COLUMNS_SQL = "SELECT date, passport FROM blacklist_feed"

_CLEANED = "regexp_replace(replace(amount, ',', '.'), '[^0-9.]', '', 'g')"

CHECK_CONSTRAINTS_SQL = f"""
SELECT 'not_null' AS check_name, 'transaction_id' AS column_name,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS violations FROM txn_feed
UNION ALL SELECT 'unique', 'transaction_id', CAST(count(*) AS BIGINT) FROM (
  SELECT transaction_id FROM (
    SELECT DISTINCT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
    FROM txn_feed WHERE transaction_id IS NOT NULL
  ) GROUP BY transaction_id HAVING count(*) > 1)
UNION ALL SELECT 'length', 'transaction_id', CAST(count(*) FILTER (WHERE length(transaction_id) > 12) AS BIGINT) FROM txn_feed
UNION ALL SELECT 'length', 'card_num', CAST(count(*) FILTER (WHERE length(card_num) > 20) AS BIGINT) FROM txn_feed
UNION ALL SELECT 'length', 'oper_type', CAST(count(*) FILTER (WHERE length(oper_type) > 8) AS BIGINT) FROM txn_feed
UNION ALL SELECT 'length', 'oper_result', CAST(count(*) FILTER (WHERE length(oper_result) > 8) AS BIGINT) FROM txn_feed
UNION ALL SELECT 'length', 'terminal', CAST(count(*) FILTER (WHERE length(terminal) > 5) AS BIGINT) FROM txn_feed
UNION ALL SELECT 'parse', 'amount', CAST(count(*) FILTER (
  WHERE amount IS NULL OR {_CLEANED} = '' OR TRY_CAST({_CLEANED} AS DECIMAL(18,2)) IS NULL) AS BIGINT)
FROM txn_feed
"""

BATCH_BY_BUSINESS_DATE_SQL = f"""
WITH f AS (
  SELECT 'transactions' AS feed, source_file AS file_name, count(*) AS row_count FROM txn_feed GROUP BY 2
  UNION ALL SELECT 'terminals', source_file, count(*) FROM terminal_feed GROUP BY 2
  UNION ALL SELECT 'blacklist', source_file, count(*) FROM blacklist_feed GROUP BY 2
)
SELECT {_FILE_DATE.format(c='file_name')} AS business_date, feed, file_name,
       CAST(row_count AS BIGINT) AS row_count,
       CAST(dense_rank() OVER (ORDER BY {_FILE_DATE.format(c='file_name')}) AS BIGINT) AS batch_no
FROM f
"""

MAX_WATERMARK_SQL = f"""
SELECT 'transactions' AS table_name, CAST(max({_FILE_DATE.format(c='source_file')}) AS TIMESTAMP) AS max_update_dt
FROM txn_feed
"""

FACT_APPEND_NEW_SQL = f"""
SELECT DISTINCT transaction_id AS trans_id, transaction_date AS trans_date, card_num, oper_type,
       {_AMT} AS amt, oper_result, terminal FROM txn_feed
"""

FACT_BLACKLIST_LOAD_SQL = "SELECT DISTINCT passport AS passport_num, date AS entry_dt FROM blacklist_feed"

SINK_APPEND_SQL = f"""
SELECT transaction_id AS trans_id, transaction_date AS trans_date, card_num, oper_type, {_AMT} AS amt,
       oper_result, terminal FROM txn_feed
"""

SINK_STAGING_OVERWRITE_SQL = f"""
SELECT DISTINCT transaction_id, transaction_date, {_AMT} AS amount, card_num, oper_type, oper_result, terminal
FROM txn_feed
WHERE {_FILE_DATE.format(c='source_file')} = (SELECT max({_FILE_DATE.format(c='source_file')}) FROM txn_feed)
"""

WATERMARK_ADVANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS step, d AS business_date,
       CAST(d AS TIMESTAMP) AS max_update_dt
FROM (SELECT DISTINCT {_FILE_DATE.format(c='source_file')} AS d FROM txn_feed)
"""

FEED_QUARANTINE_SQL = f"""
WITH conflicts AS (
  SELECT transaction_id FROM (
    SELECT DISTINCT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
    FROM txn_feed WHERE transaction_id IS NOT NULL
  ) GROUP BY transaction_id HAVING count(*) > 1
),
r AS (
  SELECT t.transaction_id, t.source_file,
    [CASE WHEN t.transaction_id IS NULL THEN 'null_id' END,
     CASE WHEN t.transaction_date IS NULL THEN 'null_date' END,
     CASE WHEN t.amount IS NULL OR {_CLEANED.replace('amount', 't.amount')} = ''
               OR TRY_CAST({_CLEANED.replace('amount', 't.amount')} AS DECIMAL(18,2)) IS NULL
          THEN 'bad_amount' END,
     CASE WHEN length(t.transaction_id) > 12 OR length(t.card_num) > 20 OR length(t.oper_type) > 8
               OR length(t.oper_result) > 8 OR length(t.terminal) > 5 THEN 'too_long' END,
     CASE WHEN c.transaction_id IS NOT NULL THEN 'conflict' END] AS reasons
  FROM txn_feed t LEFT JOIN conflicts c ON c.transaction_id = t.transaction_id
)
SELECT transaction_id, source_file, reason FROM (SELECT transaction_id, source_file, unnest(reasons) AS reason FROM r)
WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_SQL = f"""
SELECT business_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE own < business_date) AS BIGINT) AS late_rows,
       CAST(coalesce(max(CASE WHEN own < business_date THEN date_diff('day', own, business_date) END), 0)
            AS INTEGER) AS max_days_late
FROM (SELECT {_FILE_DATE.format(c='source_file')} AS business_date, CAST(transaction_date AS DATE) AS own
      FROM txn_feed)
GROUP BY business_date
"""
