WITH p AS (
    SELECT CAST(posted_at + INTERVAL 8 HOUR AS DATE) AS d, coalesce(channel, method) AS payment_channel, amount
    FROM payment_transaction WHERE lower(rtrim(transaction_type)) = 'payment' AND posted_at IS NOT NULL
)
SELECT date_trunc('month', d)::DATE AS posting_month,
       CASE WHEN day(d) <= 7 THEN 'Week 1' WHEN day(d) <= 14 THEN 'Week 2' WHEN day(d) <= 21 THEN 'Week 3'
            ELSE 'Week 4' END AS week_no,
       payment_channel, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(29, 4)) AS amount
FROM p GROUP BY 1, 2, 3
