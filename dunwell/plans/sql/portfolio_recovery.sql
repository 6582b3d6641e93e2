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
       FROM pay JOIN fa ON pay.transaction_id = fa.transaction_id WHERE fa.account_id IS NOT NULL),
ppa AS (SELECT account_id, sum(amount) AS total_amount FROM cr GROUP BY account_id),
cur AS (
    SELECT account_id, portfolio_id, debt_amount,
           row_number() OVER (PARTITION BY account_id ORDER BY effective_start DESC) AS n
    FROM account WHERE effective_end IS NULL
),
agg AS (
    SELECT cur.portfolio_id, count(*) AS accounts, sum(cur.debt_amount) AS debt_amount,
           coalesce(sum(ppa.total_amount), 0) AS collected
    FROM cur LEFT JOIN ppa ON cur.account_id = ppa.account_id WHERE cur.n = 1 GROUP BY cur.portfolio_id
)
SELECT portfolio_id, accounts, CAST(debt_amount AS DECIMAL(29, 4)) AS debt_amount, CAST(collected AS DECIMAL(29, 4)) AS collected,
       CASE WHEN debt_amount <> 0 THEN CAST(collected AS DOUBLE) / CAST(debt_amount AS DOUBLE) END AS recovery_rate
FROM agg
