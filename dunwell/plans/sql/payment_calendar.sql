WITH d AS (
    SELECT transaction_id, CAST(posted_at + INTERVAL 8 HOUR AS DATE) AS posting_date,
           CAST(paid_at + INTERVAL 8 HOUR AS DATE) AS payment_date, CAST(created_at + INTERVAL 8 HOUR AS DATE) AS created_date,
           date_trunc('month', created_at)::DATE AS created_month
    FROM payment_transaction
)
SELECT transaction_id, posting_date, date_trunc('month', posting_date)::DATE AS posting_month, payment_date,
       date_trunc('month', payment_date)::DATE AS payment_month, created_date, created_month,
       CAST(day(posting_date) AS INTEGER) AS day,
       CASE WHEN day(posting_date) <= 7 THEN 'Week 1' WHEN day(posting_date) <= 14 THEN 'Week 2'
            WHEN day(posting_date) <= 21 THEN 'Week 3' ELSE 'Week 4' END AS week_no
FROM d
