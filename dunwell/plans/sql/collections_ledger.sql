WITH pay AS (
    SELECT *, CAST(posted_at + INTERVAL 8 HOUR AS DATE) AS posted, CAST(paid_at + INTERVAL 8 HOUR AS DATE) AS paid
    FROM payment_transaction
    WHERE lower(rtrim(transaction_type)) = 'payment' AND CAST(posted_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
), m AS (SELECT transaction_id, min(created_at) AS m FROM payment_allocation GROUP BY transaction_id),
fa AS (
    SELECT al.* FROM payment_allocation al JOIN m ON al.transaction_id = m.transaction_id AND al.created_at = m.m
),
kept AS (
    SELECT portfolio_id, reporting_name,
           CASE WHEN lower(reporting_name) LIKE '%svc%' OR lower(rtrim(is_servicing)) = 'yes' THEN 'Debt Servicing' ELSE 'Debt Purchase' END AS business
    FROM portfolio
    WHERE NOT coalesce(lower(rtrim(is_pending_deletion)) = 'yes' AND lower(rtrim(is_test)) = 'yes', false)
      AND base_name IS NOT NULL AND lower(base_name) NOT LIKE '%delet%' AND lower(base_name) NOT LIKE '%dummy%'
),
cur AS (SELECT * FROM agency_assignment WHERE effective_end IS NULL),
s AS (SELECT account_id, max(started_at) AS s FROM cur WHERE started_at IS NOT NULL GROUP BY account_id),
ca AS (
    SELECT cur.account_id, cur.agency_name FROM cur JOIN s ON cur.account_id = s.account_id AND cur.started_at = s.s
    WHERE lower(rtrim(cur.status)) = 'in progress' AND cur.ended_at IS NULL
),
joined AS (
    SELECT pay.*, a.account_id, a.account_number, a.card_number, a.portfolio_name, k.reporting_name, a.stage, k.business, a.debt_amount,
           a.outstanding_balance AS balance, a.outstanding_amount, a.outsourcing, b.display_name AS bank, b.code_detail AS bank_number,
           pp.plan_id AS pp_id, pp.installment_count, pp.single_amount, pp.regular_amount, pp.plan_balance, pp.is_partial,
           pp.commission_owner, pp.from_portal, pp.from_gateway,
           'TL - ' || coalesce(ca.agency_name, CASE WHEN lower(rtrim(a.stage)) = 'outsourcing' THEN 'RESTING' ELSE 'HOUSE' END) AS agency
    FROM pay JOIN fa ON pay.transaction_id = fa.transaction_id
    JOIN account a ON fa.account_id = a.account_id AND a.effective_end IS NULL
    JOIN kept k ON a.portfolio_id = k.portfolio_id
    LEFT JOIN ref_code b ON b.code_id = fa.bank_account_id AND b.code_set = 'bank_account'
    LEFT JOIN ca ON ca.account_id = a.account_id
    LEFT JOIN payment_plan pp ON fa.plan_id = pp.plan_id
)
SELECT DISTINCT posted AS posting_date, date_trunc('month', posted)::DATE AS posting_month, paid AS payment_date,
       date_trunc('month', paid)::DATE AS payment_month, CAST(created_at + INTERVAL 8 HOUR AS DATE) AS created_date,
       date_trunc('month', created_at)::DATE AS created_month, CAST(day(posted) AS INTEGER) AS day,
       CASE WHEN day(posted) <= 7 THEN 'Week 1' WHEN day(posted) <= 14 THEN 'Week 2' WHEN day(posted) <= 21 THEN 'Week 3' ELSE 'Week 4' END AS week_no,
       account_id, account_number, card_number, portfolio_name AS base_portfolio, reporting_name AS reporting_portfolio, stage, business,
       transaction_id AS tran_id, pp_id, debt_amount AS gcv, outstanding_amount AS outstanding_balance, amount AS payment_amount_lcy,
       coalesce(channel, method) AS payment_channel, transaction_type AS tran_type, bank AS bank_account_name, bank_number AS bank_account_number,
       remarks, CASE WHEN outsourcing = 1 THEN 'Outsource' ELSE 'In House' END AS unit, agency,
       CASE WHEN pp_id IS NULL THEN agency WHEN commission_owner IS NULL OR commission_owner LIKE '%#%' THEN 'TL - HOUSE' ELSE commission_owner END AS owner,
       CASE WHEN from_portal = 1 THEN 'Payment Portal' WHEN from_gateway = 1 THEN 'Payment Gateway' ELSE ' Tele Calling' END AS pp_channel,
       CASE WHEN installment_count = 1 THEN single_amount ELSE regular_amount END AS installment_amount, plan_balance,
       CASE WHEN pp_id IS NOT NULL THEN
                CASE WHEN installment_count > 1 THEN 'Installments'
                     WHEN installment_count = 1 AND lower(rtrim(is_partial)) = 'no' THEN 'Full Settlement'
                     WHEN installment_count = 1 AND (lower(rtrim(is_partial)) = 'yes' OR is_partial IS NULL) THEN 'One Off Payment' END
            WHEN amount <= 0 OR debt_amount < 1.5 * amount THEN 'Full Settlement' ELSE 'Installments' END AS payment_type,
       CASE WHEN balance <= 0 OR amount <= 0 OR balance < 1.5 * amount THEN 'Yes' ELSE 'No' END AS settled_this_month,
       'Testland' AS country, 'TL' AS country_code
FROM joined
