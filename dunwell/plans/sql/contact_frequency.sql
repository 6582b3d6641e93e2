WITH pc AS (
    SELECT * FROM phone_call
    WHERE account_id IS NOT NULL
      AND CAST(created_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
)
SELECT account_id, count(DISTINCT call_id) AS calls,
       count(DISTINCT CAST(created_at + INTERVAL 8 HOUR AS DATE)) AS call_days,
       min(created_at) AS first_call_at, max(created_at) AS last_call_at,
       count(DISTINCT lower(rtrim(owner))) AS owners
FROM pc GROUP BY account_id
