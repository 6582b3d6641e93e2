WITH pay AS (
    SELECT * FROM payment_transaction WHERE lower(rtrim(transaction_type)) = 'payment' AND posted_at IS NOT NULL
), m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
cr AS (
    SELECT DISTINCT pay.transaction_id, al.account_id, pay.amount, pay.posted_at
    FROM pay JOIN m ON pay.transaction_id = m.transaction_id
    JOIN payment_allocation al ON al.transaction_id = m.transaction_id AND al.created_at = m.m
    WHERE al.account_id IS NOT NULL
),
acc AS (
    SELECT * FROM (
        SELECT account_id, portfolio_id, batch_id, debt_amount,
               row_number() OVER (PARTITION BY account_id ORDER BY effective_start DESC) AS n
        FROM account WHERE effective_end IS NULL
    ) WHERE n = 1
),
loaded AS (
    SELECT a.account_id, a.portfolio_id, a.debt_amount, date_trunc('month', b.created_at)::DATE AS load_month
    FROM acc a JOIN batch b ON a.batch_id = b.batch_id WHERE b.created_at IS NOT NULL AND b.created_at < TIMESTAMP '2026-07-01'
),
books AS (
    SELECT portfolio_id, load_month, count(*) AS accounts, CAST(sum(debt_amount) AS DECIMAL(29, 4)) AS debt_amount
    FROM loaded GROUP BY ALL
),
ages AS (
    SELECT b.*, unnest(range(date_diff('month', load_month, DATE '2026-06-01') + 1)) AS months_on_book FROM books b
),
paid AS (
    SELECT l.portfolio_id, l.load_month, date_diff('month', l.load_month, date_trunc('month', cr.posted_at + INTERVAL 8 HOUR)::DATE) AS age,
           sum(cr.amount) AS amount
    FROM cr JOIN loaded l ON l.account_id = cr.account_id GROUP BY ALL
),
curve AS (
    SELECT a.portfolio_id, a.load_month, CAST(a.months_on_book AS INTEGER) AS months_on_book, a.accounts, a.debt_amount,
           CAST(coalesce(p.amount, 0) AS DECIMAL(29, 4)) AS collected
    FROM ages a LEFT JOIN paid p
      ON a.portfolio_id IS NOT DISTINCT FROM p.portfolio_id AND a.load_month = p.load_month AND a.months_on_book = p.age
),
summed AS (
    SELECT *, CAST(sum(collected) OVER (PARTITION BY portfolio_id, load_month ORDER BY months_on_book) AS DECIMAL(29, 4)) AS cumulative
    FROM curve
)
SELECT *, CASE WHEN debt_amount <> 0 THEN CAST(cumulative AS DOUBLE) / CAST(debt_amount AS DOUBLE) END AS recovery_rate FROM summed
