SELECT CAST(created_at + INTERVAL 8 HOUR AS DATE) AS call_date, count(*) AS calls,
       sum(CASE WHEN effective_start > created_at + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS late_calls,
       max(effective_start) AS last_loaded_at
FROM phone_call WHERE created_at >= TIMESTAMP '2000-01-01 00:00:00'
GROUP BY 1
