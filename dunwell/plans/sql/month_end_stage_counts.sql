WITH t AS (
    SELECT (last_day(d) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND) AS at
    FROM (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS d)
)
SELECT date_trunc('month', t.at)::DATE AS month, lower(rtrim(a.stage)) AS stage, count(*) AS accounts,
       CAST(sum(a.outstanding_balance) AS DECIMAL(29, 4)) AS outstanding_balance
FROM t JOIN account a ON a.effective_start <= t.at AND (a.effective_end IS NULL OR a.effective_end > t.at)
GROUP BY 1, 2
