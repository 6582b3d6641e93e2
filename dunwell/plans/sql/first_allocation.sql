WITH m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.transaction_id, al.allocation_id, al.account_id, al.plan_id, al.bank_account_id, al.allocated_amount,
           al.created_at AS allocation_created_at
    FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
)
SELECT t.transaction_id, fa.allocation_id, fa.account_id, fa.plan_id, fa.bank_account_id, fa.allocated_amount,
       fa.allocation_created_at
FROM payment_transaction t LEFT JOIN fa ON t.transaction_id = fa.transaction_id
