WITH run AS (
    SELECT CAST(n AS INTEGER) AS run_no,
           CASE WHEN n = 1 THEN TIMESTAMP '0001-01-01' ELSE TIMESTAMP '2026-06-25' + to_days(CAST(n - 2 AS INTEGER)) END AS low,
           CASE WHEN n = 9 THEN TIMESTAMP '9999-01-01' ELSE TIMESTAMP '2026-06-25' + to_days(CAST(n - 1 AS INTEGER)) END AS high
    FROM (SELECT unnest(range(1, 10)) AS n)
),
live AS (
    SELECT portfolio_id FROM portfolio
    WHERE coalesce(lower(rtrim(is_pending_deletion)), '') <> 'yes' AND coalesce(lower(rtrim(is_test)), '') <> 'yes'
      AND lower(coalesce(reporting_name, base_name)) NOT LIKE '%delet%' AND lower(coalesce(reporting_name, base_name)) NOT LIKE '%dummy%'
),
logged AS (
    SELECT pc.effective_start FROM phone_call pc JOIN account a ON a.account_id = pc.account_id AND a.effective_end IS NULL
    JOIN live l ON l.portfolio_id = a.portfolio_id
    WHERE pc.owner IS NOT NULL AND NOT (lower(rtrim(pc.owner)) = 'system admin' AND pc.owner LIKE '%#%' AND lower(pc.owner) LIKE '%ssis%')
)
SELECT r.run_no,
       (SELECT count(*) FROM phone_call WHERE effective_start >= r.low AND effective_start < r.high) AS loaded_rows,
       (SELECT count(DISTINCT (created_at + INTERVAL 8 HOUR)::DATE) FROM phone_call WHERE effective_start >= r.low AND effective_start < r.high) AS touched_dates,
       (SELECT count(*) FROM logged WHERE effective_start < r.high) AS table_rows
FROM run r
