WITH pay AS (
    SELECT * FROM payment_transaction WHERE lower(rtrim(transaction_type)) = 'payment' AND posted_at IS NOT NULL
), m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
cr AS (
    SELECT DISTINCT pay.transaction_id, al.account_id, pay.amount, pay.posted_at
    FROM pay JOIN m ON pay.transaction_id = m.transaction_id
    JOIN payment_allocation al ON al.transaction_id = m.transaction_id AND al.created_at = m.m
    WHERE al.account_id IS NOT NULL
),
placement AS (
    SELECT DISTINCT a.assignment_id, a.account_id, a.agency_name, a.started_at, a.ended_at
    FROM agency_assignment a
    WHERE a.effective_start = (SELECT max(b.effective_start) FROM agency_assignment b WHERE b.assignment_id = a.assignment_id)
),
held AS (
    SELECT cr.*, p.agency_name,
           row_number() OVER (PARTITION BY cr.transaction_id, cr.account_id ORDER BY p.started_at DESC NULLS LAST, p.assignment_id DESC) AS n
    FROM cr LEFT JOIN placement p
      ON p.account_id = cr.account_id AND p.started_at <= cr.posted_at AND (p.ended_at IS NULL OR p.ended_at > cr.posted_at)
)
SELECT min(coalesce(agency_name, 'HOUSE')) AS agency,
       date_trunc('month', posted_at + INTERVAL 8 HOUR)::DATE AS posting_month,
       count(*) AS payments, count(DISTINCT account_id) AS accounts, CAST(sum(amount) AS DECIMAL(29, 4)) AS amount
FROM held WHERE n = 1
GROUP BY lower(rtrim(coalesce(agency_name, 'HOUSE'))), 2
