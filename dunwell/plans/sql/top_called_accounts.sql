WITH pc AS (
    SELECT * FROM phone_call
    WHERE account_id IS NOT NULL
      AND CAST(created_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
),
per AS (SELECT account_id, count(DISTINCT call_id) AS calls, max(created_at) AS last_call_at FROM pc GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, account_id ASC) AS INTEGER) AS rank_no, account_id, calls, last_call_at
FROM per ORDER BY calls DESC, account_id ASC LIMIT 100
