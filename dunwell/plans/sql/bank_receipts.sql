WITH m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.transaction_id, al.allocation_id, al.account_id, al.plan_id, al.bank_account_id, al.allocated_amount,
           al.created_at AS allocation_created_at
    FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
),
p AS (SELECT transaction_id, amount, date_trunc('month', CAST(posted_at + INTERVAL 8 HOUR AS DATE))::DATE AS posting_month
      FROM payment_transaction WHERE lower(rtrim(transaction_type)) = 'payment' AND posted_at IS NOT NULL),
pb AS (SELECT DISTINCT p.transaction_id, p.amount, p.posting_month, fa.bank_account_id
       FROM p LEFT JOIN fa ON p.transaction_id = fa.transaction_id),
banks AS (SELECT code_id, display_name, code_detail FROM ref_code WHERE code_set = 'bank_account')
SELECT pb.bank_account_id, pb.posting_month, min(banks.display_name) AS bank_account_name,
       min(banks.code_detail) AS bank_account_number, count(*) AS transactions, CAST(sum(pb.amount) AS DECIMAL(29, 4)) AS amount
FROM pb LEFT JOIN banks ON pb.bank_account_id = banks.code_id
GROUP BY pb.bank_account_id, pb.posting_month
