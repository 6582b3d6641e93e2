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
calls AS (
    SELECT account_id, created_at, coalesce(owner, '') AS owner, coalesce(outcome, '') AS outcome, coalesce(disposition, '') AS disposition
    FROM phone_call WHERE account_id IS NOT NULL
    QUALIFY created_at = max(created_at) OVER (PARTITION BY account_id)
),
largest AS (
    SELECT *, lower(rtrim(owner)) AS k,
           max(lower(rtrim(outcome))) OVER (PARTITION BY account_id, lower(rtrim(owner))) AS top_outcome,
           max(lower(rtrim(disposition))) OVER (PARTITION BY account_id, lower(rtrim(owner))) AS top_disposition
    FROM calls
),
lc AS (
    SELECT account_id, created_at + INTERVAL 8 HOUR AS called, min(owner) AS called_by,
           min(outcome) FILTER (lower(rtrim(outcome)) = top_outcome) AS outcome,
           min(disposition) FILTER (lower(rtrim(disposition)) = top_disposition) AS disposition
    FROM largest GROUP BY account_id, created_at, k
),
plans AS (
    SELECT p.*, max(lower(rtrim(p.commission_owner))) OVER (PARTITION BY p.account_id) AS top_owner,
           max(lower(rtrim(p.status))) OVER (PARTITION BY p.account_id) AS top_status
    FROM payment_plan p JOIN account a ON p.account_id = a.account_id WHERE a.effective_end IS NULL
),
lp AS (
    SELECT account_id, max(created_at) + INTERVAL 8 HOUR AS planned,
           sum(CASE WHEN installment_count = 1 THEN single_amount ELSE regular_amount END) AS installment_amount,
           sum(plan_balance) AS plan_balance,
           min(commission_owner) FILTER (lower(rtrim(commission_owner)) = top_owner) AS commission_owner,
           min(status) FILTER (lower(rtrim(status)) = top_status) AS plan_status
    FROM plans GROUP BY account_id
),
cur AS (SELECT * FROM agency_assignment WHERE effective_end IS NULL),
s AS (SELECT account_id, max(started_at) AS s FROM cur WHERE started_at IS NOT NULL GROUP BY account_id),
ca AS (
    SELECT cur.account_id, cur.agency_name FROM cur JOIN s ON cur.account_id = s.account_id AND cur.started_at = s.s
    WHERE lower(rtrim(cur.status)) = 'in progress' AND cur.ended_at IS NULL
),
joined AS (
    SELECT a.*, l.business, l.base_name, l.display_name, CAST(b.created_at AS DATE) AS loaded, lc.* EXCLUDE (account_id), lp.* EXCLUDE (account_id),
           coalesce(lower(rtrim(a.stage)) IN ('closed', 'pending close review', 'pending paid review'), false) AS closed,
           CAST(lc.called AS DATE) AS call_day, CAST(lp.planned AS DATE) AS plan_day,
           CASE WHEN coalesce(call_day, DATE '1900-01-01') >= coalesce(plan_day, DATE '1900-01-01') THEN call_day ELSE plan_day END AS acted,
           coalesce(ca.agency_name, CASE WHEN lower(rtrim(a.stage)) = 'outsourcing' THEN 'RESTING' ELSE 'HOUSE' END) AS agency
    FROM account a JOIN live l ON a.portfolio_id = l.portfolio_id JOIN batch b ON a.batch_id = b.batch_id
    LEFT JOIN lc ON a.account_id = lc.account_id LEFT JOIN lp ON a.account_id = lp.account_id LEFT JOIN ca ON a.account_id = ca.account_id
    WHERE a.effective_end IS NULL
)
SELECT DISTINCT DATE '2026-07-01' AS as_of_date, account_id, batch_id, contact_id, account_number, card_number, customer_name, seller, business,
       base_name AS base_portfolio, display_name AS reporting_portfolio, debt_amount AS gcv, principal AS pv, outstanding_balance,
       outstanding_principal, stage, CAST(year(written_off_at) AS INTEGER) AS write_off_year, CAST(date_trunc('month', written_off_at) AS DATE) AS write_off_month,
       loaded AS load_date, called AS last_call_date, strftime(called, '%H:%M:%S.%g') AS call_time,
       date_diff('day', call_day, DATE '2026-07-02') AS days_last_called,
       CASE WHEN year(call_day) = 1900 THEN '08. No Agent Activity'
         WHEN closed THEN '10. Closed'
         WHEN date_diff('day', call_day, DATE '2026-07-02') BETWEEN 0 AND 7 THEN '00. Less Than 1 Week'
         WHEN date_diff('day', call_day, DATE '2026-07-02') BETWEEN 8 AND 14 THEN '01. 1 Week to 2 Weeks'
         WHEN date_diff('day', call_day, DATE '2026-07-02') BETWEEN 15 AND 21 THEN '02. 2 Weeks to 3 Weeks'
         WHEN date_diff('day', call_day, DATE '2026-07-02') BETWEEN 22 AND 30 THEN '03. 3 Weeks to 1 Months'
         WHEN date_diff('day', call_day, DATE '2026-07-02') BETWEEN 31 AND 60 THEN '04. 1 Month to 2 Months'
         WHEN date_diff('day', call_day, DATE '2026-07-02') BETWEEN 61 AND 90 THEN '05. 2 Months to 3 Months'
         WHEN date_diff('day', call_day, DATE '2026-07-02') BETWEEN 91 AND 120 THEN '06. 3 Monhts to 4 Months'
         WHEN date_diff('day', call_day, DATE '2026-07-02') >= 121 THEN '07. More than 4 Months'
         ELSE '09. Unknown' END AS last_called_date_bucket,
       coalesce(called_by, '') AS last_called_by, coalesce(outcome, '') AS last_call_outcome, coalesce(disposition, '') AS last_call_disposition,
       CASE WHEN called IS NOT NULL THEN '' END AS call_type, planned AS last_pp_date,
       date_diff('day', plan_day, DATE '2026-07-02') AS days_last_pp,
       CASE WHEN year(plan_day) = 1900 THEN '08. No Agent Activity'
         WHEN closed THEN '10. Closed'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') BETWEEN 0 AND 7 THEN '00. Less Than 1 Week'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') BETWEEN 8 AND 14 THEN '01. 1 Week to 2 Weeks'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') BETWEEN 15 AND 21 THEN '02. 2 Weeks to 3 Weeks'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') BETWEEN 22 AND 30 THEN '03. 3 Weeks to 1 Months'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') BETWEEN 31 AND 60 THEN '04. 1 Month to 2 Months'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') BETWEEN 61 AND 90 THEN '05. 2 Months to 3 Months'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') BETWEEN 91 AND 120 THEN '06. 3 Monhts to 4 Months'
         WHEN date_diff('day', plan_day, DATE '2026-07-02') >= 121 THEN '07. More than 4 Months'
         ELSE '09. Unknown' END AS last_pp_date_bucket,
       commission_owner, installment_amount, plan_balance, acted AS last_action_date, 'Testland' AS country, 'TL' AS country_alpha2,
       CASE WHEN closed THEN 0 WHEN acted IS NULL THEN 999 ELSE date_diff('day', acted, DATE '2026-07-02') END AS days_last_actioned,
       CASE WHEN year(acted) = 1900 THEN '08. No Agent Activity'
         WHEN closed THEN '10. Closed'
         WHEN date_diff('day', acted, DATE '2026-07-02') BETWEEN 0 AND 7 THEN '00. Less Than 1 Week'
         WHEN date_diff('day', acted, DATE '2026-07-02') BETWEEN 8 AND 14 THEN '01. 1 Week to 2 Weeks'
         WHEN date_diff('day', acted, DATE '2026-07-02') BETWEEN 15 AND 21 THEN '02. 2 Weeks to 3 Weeks'
         WHEN date_diff('day', acted, DATE '2026-07-02') BETWEEN 22 AND 30 THEN '03. 3 Weeks to 1 Months'
         WHEN date_diff('day', acted, DATE '2026-07-02') BETWEEN 31 AND 60 THEN '04. 1 Month to 2 Months'
         WHEN date_diff('day', acted, DATE '2026-07-02') BETWEEN 61 AND 90 THEN '05. 2 Months to 3 Months'
         WHEN date_diff('day', acted, DATE '2026-07-02') BETWEEN 91 AND 120 THEN '06. 3 Monhts to 4 Months'
         WHEN date_diff('day', acted, DATE '2026-07-02') >= 121 THEN '07. More than 4 Months'
         ELSE '09. Unknown' END AS last_action_date_bucket,
       CASE WHEN coalesce(date_diff('day', call_day, DATE '2026-07-02'), 999) > 3 THEN 'Yes' ELSE 'No' END AS not_called_3_days,
       CASE WHEN coalesce(date_diff('day', acted, DATE '2026-07-02'), 999) > 3 THEN 'Yes' ELSE 'No' END AS not_actioned_3_days,
       CASE WHEN loaded >= DATE '2026-06-30' AND acted IS NULL THEN 'Yes' ELSE 'No' END AS new_load_not_called,
       CASE WHEN coalesce(date_diff('day', acted, DATE '2026-07-02'), 999) > 30 THEN 'Yes' ELSE 'No' END AS not_actioned_30_days,
       'TL - ' || agency AS agency_country_specific, agency, CASE WHEN outsourcing = 1 THEN 'Outsource' ELSE 'In House' END AS unit,
       debt_amount, principal AS principal_value, plan_status
FROM joined
