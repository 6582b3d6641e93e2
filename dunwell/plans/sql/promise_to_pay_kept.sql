WITH m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.transaction_id, al.allocation_id, al.account_id, al.plan_id, al.bank_account_id, al.allocated_amount,
           al.created_at AS allocation_created_at
    FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
),
pr AS (
    SELECT DISTINCT account_id, CAST(created_at + INTERVAL 8 HOUR AS DATE) AS promise_date FROM phone_call
    WHERE account_id IS NOT NULL AND lower(rtrim(disposition)) = 'promise to pay'
      AND CAST(created_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
),
cr AS (
    SELECT DISTINCT t.transaction_id, fa.account_id, t.amount, CAST(t.posted_at + INTERVAL 8 HOUR AS DATE) AS posting_date
    FROM payment_transaction t JOIN fa ON t.transaction_id = fa.transaction_id
    WHERE lower(rtrim(t.transaction_type)) = 'payment' AND fa.account_id IS NOT NULL AND t.posted_at IS NOT NULL
),
mt AS (
    SELECT pr.account_id, pr.promise_date, cr.transaction_id, cr.amount FROM pr JOIN cr ON pr.account_id = cr.account_id
    WHERE date_diff('day', pr.promise_date, cr.posting_date) BETWEEN 0 AND 14
),
k AS (SELECT promise_date, count(*) AS kept FROM (SELECT DISTINCT account_id, promise_date FROM mt) GROUP BY 1),
ka AS (SELECT promise_date, sum(amount) AS kept_amount FROM (SELECT DISTINCT promise_date, transaction_id, amount FROM mt) GROUP BY 1),
c AS (SELECT promise_date, count(*) AS promises FROM pr GROUP BY 1)
SELECT c.promise_date, c.promises, coalesce(k.kept, 0) AS kept, CAST(coalesce(ka.kept_amount, 0) AS DECIMAL(29, 4)) AS kept_amount
FROM c LEFT JOIN k ON c.promise_date = k.promise_date LEFT JOIN ka ON c.promise_date = ka.promise_date
