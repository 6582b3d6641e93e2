WITH pay AS (
    SELECT * FROM payment_transaction
    WHERE lower(rtrim(transaction_type)) = 'payment' AND CAST(posted_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
), m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.transaction_id, al.allocation_id, al.account_id, al.plan_id, al.bank_account_id, al.allocated_amount,
           al.created_at AS allocation_created_at
    FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
),
cr AS (SELECT DISTINCT pay.transaction_id, fa.account_id, pay.amount
       FROM pay JOIN fa ON pay.transaction_id = fa.transaction_id WHERE fa.account_id IS NOT NULL)
SELECT account_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(29, 4)) AS total_amount FROM cr GROUP BY account_id
