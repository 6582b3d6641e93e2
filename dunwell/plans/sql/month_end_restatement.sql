WITH t AS (
    SELECT d AS month, (last_day(d) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND) AS instant
    FROM (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS d)
),
pay AS (
    SELECT t.month, t.instant, p.transaction_id, p.amount, p.effective_start
    FROM payment_transaction p JOIN t ON date_trunc('month', p.posted_at + INTERVAL 8 HOUR)::DATE = t.month
    WHERE lower(rtrim(p.transaction_type)) = 'payment'
),
now_first AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY 1),
then_first AS (
    SELECT pay.transaction_id, min(al.created_at) AS m
    FROM pay JOIN payment_allocation al ON al.transaction_id = pay.transaction_id AND al.effective_start <= pay.instant
    WHERE pay.effective_start <= pay.instant GROUP BY 1
),
current_pairs AS (
    SELECT DISTINCT pay.month, pay.instant, pay.transaction_id, pay.amount, al.account_id
    FROM pay JOIN now_first f ON f.transaction_id = pay.transaction_id
    JOIN payment_allocation al ON al.transaction_id = pay.transaction_id AND al.created_at = f.m WHERE al.account_id IS NOT NULL
),
reported_pairs AS (
    SELECT DISTINCT pay.month, pay.instant, pay.transaction_id, pay.amount, al.account_id
    FROM pay JOIN then_first f ON f.transaction_id = pay.transaction_id
    JOIN payment_allocation al ON al.transaction_id = pay.transaction_id AND al.created_at = f.m AND al.effective_start <= pay.instant
    WHERE al.account_id IS NOT NULL
),
pairs AS (
    SELECT month, instant, transaction_id, amount, account_id, max(c) AS c, max(r) AS r
    FROM (SELECT *, 1 AS c, 0 AS r FROM current_pairs UNION ALL SELECT *, 0, 1 FROM reported_pairs) GROUP BY ALL
),
placed AS (
    SELECT p.*, a.portfolio_id, row_number() OVER (PARTITION BY p.transaction_id, p.account_id ORDER BY a.effective_start DESC) AS n
    FROM pairs p JOIN account a ON a.account_id = p.account_id AND a.effective_start <= p.instant AND (a.effective_end IS NULL OR a.effective_end > p.instant)
)
SELECT month, portfolio_id, CAST(sum(r) AS BIGINT) AS reported_payments, CAST(sum(c) AS BIGINT) AS current_payments,
       CAST(coalesce(sum(CASE WHEN r = 1 THEN amount END), 0) AS DECIMAL(29, 4)) AS reported_amount,
       CAST(coalesce(sum(CASE WHEN c = 1 THEN amount END), 0) AS DECIMAL(29, 4)) AS current_amount,
       count(CASE WHEN c = 1 AND r = 0 THEN 1 END) AS added, count(CASE WHEN c = 0 AND r = 1 THEN 1 END) AS removed
FROM placed WHERE n = 1 GROUP BY 1, 2
