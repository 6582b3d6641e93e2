WITH pay AS (
    SELECT * FROM payment_transaction
    WHERE lower(rtrim(transaction_type)) = 'payment' AND CAST(posted_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
), m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.transaction_id, al.allocation_id, al.account_id, al.plan_id, al.bank_account_id, al.allocated_amount,
           al.created_at AS allocation_created_at
    FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
)
SELECT pay.transaction_id, fa.allocation_id, fa.account_id, fa.plan_id,
       CASE WHEN pp.plan_id IS NOT NULL THEN
                CASE WHEN pp.installment_count > 1 THEN 'Installments'
                     WHEN pp.installment_count = 1 AND lower(rtrim(pp.is_partial)) = 'no' THEN 'Full Settlement'
                     WHEN pp.installment_count = 1 AND (lower(rtrim(pp.is_partial)) = 'yes' OR pp.is_partial IS NULL)
                         THEN 'One Off Payment' END
            WHEN pay.amount <= 0 OR a.debt_amount < 1.5 * pay.amount THEN 'Full Settlement'
            ELSE 'Installments' END AS payment_type
FROM pay JOIN fa ON pay.transaction_id = fa.transaction_id
JOIN account a ON fa.account_id = a.account_id AND a.effective_end IS NULL
LEFT JOIN payment_plan pp ON fa.plan_id = pp.plan_id
