WITH pay AS (
    SELECT * FROM payment_transaction
    WHERE lower(rtrim(transaction_type)) = 'payment' AND CAST(posted_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
), m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.transaction_id, al.allocation_id, al.account_id, al.plan_id, al.bank_account_id, al.allocated_amount,
           al.created_at AS allocation_created_at
    FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
),
r AS (
    SELECT pay.transaction_id, pay.amount,
        CASE WHEN NOT EXISTS (SELECT 1 FROM payment_allocation al WHERE al.transaction_id = pay.transaction_id AND al.created_at IS NOT NULL)
                 THEN 'no_allocation'
             WHEN NOT EXISTS (SELECT 1 FROM fa JOIN account a ON fa.account_id = a.account_id AND a.effective_end IS NULL
                              WHERE fa.transaction_id = pay.transaction_id)
                 THEN 'no_account'
             WHEN NOT EXISTS (SELECT 1 FROM fa JOIN account a ON fa.account_id = a.account_id AND a.effective_end IS NULL
                              JOIN portfolio p ON a.portfolio_id = p.portfolio_id
                              WHERE fa.transaction_id = pay.transaction_id)
                 THEN 'no_portfolio'
             ELSE 'linked' END AS reason
    FROM pay
)
SELECT reason, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(29, 4)) AS amount FROM r GROUP BY reason
