WITH live AS (
    SELECT portfolio_id, coalesce(reporting_name, base_name) AS display_name
    FROM portfolio
    WHERE coalesce(lower(rtrim(is_pending_deletion)), '') <> 'yes' AND coalesce(lower(rtrim(is_test)), '') <> 'yes'
      AND lower(coalesce(reporting_name, base_name)) NOT LIKE '%delet%' AND lower(coalesce(reporting_name, base_name)) NOT LIKE '%dummy%'
),
acc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_start DESC) AS n FROM account WHERE effective_end IS NULL)
    WHERE n = 1 AND coalesce(outsourcing, 0) <> 1
      AND lower(rtrim(stage)) NOT IN ('outsourcing', 'closed', 'pending close review', 'pending paid review')
),
called AS (SELECT account_id, (max(created_at) + INTERVAL 8 HOUR)::DATE AS day FROM phone_call GROUP BY 1),
planned AS (SELECT account_id, max(created_at) AS at FROM payment_plan GROUP BY 1),
number AS (
    SELECT DISTINCT contact_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number FROM phone
    WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 8 AND coalesce(lower(rtrim(is_valid)), '') <> 'no'
)
SELECT a.account_id, n.phone_number, l.display_name AS portfolio,
       CASE WHEN b.created_at >= TIMESTAMP '2026-06-30' AND c.day IS NULL AND p.at IS NULL THEN 'Yes' ELSE 'No' END AS new_load,
       date_diff('day', c.day, DATE '2026-07-02') AS days_last_called, a.outstanding_balance
FROM acc a JOIN live l ON l.portfolio_id = a.portfolio_id JOIN number n ON n.contact_id = a.contact_id
LEFT JOIN called c ON c.account_id = a.account_id LEFT JOIN planned p ON p.account_id = a.account_id LEFT JOIN batch b ON b.batch_id = a.batch_id
WHERE c.day IS NULL OR c.day < DATE '2026-06-29'
