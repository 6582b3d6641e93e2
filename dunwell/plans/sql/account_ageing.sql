WITH live AS (
    SELECT portfolio_id, base_name, reporting_name, coalesce(reporting_name, base_name) AS display_name,
           CASE WHEN lower(coalesce(reporting_name, base_name)) LIKE '%svc%' OR lower(rtrim(is_servicing)) = 'yes'
                THEN 'Debt Servicing' ELSE 'Debt Purchase' END AS business
    FROM portfolio
    WHERE coalesce(lower(rtrim(is_pending_deletion)), '') <> 'yes'
      AND coalesce(lower(rtrim(is_test)), '') <> 'yes'
      AND coalesce(reporting_name, base_name) IS NOT NULL
      AND lower(coalesce(reporting_name, base_name)) NOT LIKE '%delet%'
      AND lower(coalesce(reporting_name, base_name)) NOT LIKE '%dummy%'
),
acc AS (
    SELECT a.account_id, a.stage, a.batch_id, l.display_name
    FROM account a JOIN live l ON a.portfolio_id = l.portfolio_id
    WHERE a.effective_end IS NULL
),
lc AS (SELECT account_id, CAST(max(created_at) + INTERVAL 8 HOUR AS DATE) AS c
       FROM phone_call WHERE account_id IS NOT NULL GROUP BY account_id),
lp AS (SELECT account_id, CAST(max(created_at) + INTERVAL 8 HOUR AS DATE) AS p
       FROM payment_plan WHERE account_id IS NOT NULL GROUP BY account_id),
act AS (
    SELECT acc.*, lc.c,
           CASE WHEN coalesce(lc.c, DATE '1900-01-01') >= coalesce(lp.p, DATE '1900-01-01') THEN lc.c ELSE lp.p END
               AS last_action_date
    FROM acc LEFT JOIN lc ON acc.account_id = lc.account_id LEFT JOIN lp ON acc.account_id = lp.account_id
),
ageing AS (
    SELECT account_id, stage, batch_id, display_name, c, last_action_date,
           CAST(CASE WHEN lower(rtrim(stage)) IN ('closed', 'pending close review', 'pending paid review') THEN 0
                     WHEN last_action_date IS NULL THEN 999
                     ELSE date_diff('day', last_action_date, DATE '2026-07-02') END AS BIGINT) AS days_last_actioned,
           CASE WHEN year(last_action_date) = 1900 THEN '08. No Agent Activity'
         WHEN lower(rtrim(stage)) IN ('closed', 'pending close review', 'pending paid review') THEN '10. Closed'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') BETWEEN 0 AND 7 THEN '00. Less Than 1 Week'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') BETWEEN 8 AND 14 THEN '01. 1 Week to 2 Weeks'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') BETWEEN 15 AND 21 THEN '02. 2 Weeks to 3 Weeks'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') BETWEEN 22 AND 30 THEN '03. 3 Weeks to 1 Months'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') BETWEEN 31 AND 60 THEN '04. 1 Month to 2 Months'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') BETWEEN 61 AND 90 THEN '05. 2 Months to 3 Months'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') BETWEEN 91 AND 120 THEN '06. 3 Monhts to 4 Months'
         WHEN date_diff('day', last_action_date, DATE '2026-07-02') >= 121 THEN '07. More than 4 Months'
         ELSE '09. Unknown' END AS last_action_date_bucket
    FROM act
)
SELECT account_id, stage, last_action_date, days_last_actioned, last_action_date_bucket FROM ageing
