WITH pay AS (
    SELECT * FROM payment_transaction
    WHERE lower(rtrim(transaction_type)) = 'payment' AND CAST(posted_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
), m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.transaction_id, al.allocation_id, al.account_id, al.plan_id, al.bank_account_id, al.allocated_amount,
           al.created_at AS allocation_created_at
    FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
)
SELECT coalesce(pay.channel, pay.method) AS payment_channel,
       CASE WHEN pp.from_portal = 1 THEN 'Payment Portal' WHEN pp.from_gateway = 1 THEN 'Payment Gateway'
            ELSE ' Tele Calling' END AS pp_channel,
       count(*) AS rows, CAST(sum(pay.amount) AS DECIMAL(29, 4)) AS amount
FROM pay LEFT JOIN fa ON pay.transaction_id = fa.transaction_id LEFT JOIN payment_plan pp ON fa.plan_id = pp.plan_id
GROUP BY 1, 2
