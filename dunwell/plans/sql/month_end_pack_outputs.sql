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
      AND lower(rtrim(is_servicing)) = 'no'
),
versions AS (
    SELECT * FROM account WHERE effective_start <= TIMESTAMP '2026-01-31 23:59:59' AND (effective_end IS NULL OR effective_end > TIMESTAMP '2026-01-31 23:59:59')
),
joined AS (
    SELECT pay.*, a.account_id, a.account_number, a.card_number, a.portfolio_name, k.reporting_name, a.stage, k.business, a.debt_amount,
           a.outstanding_balance AS balance, a.outstanding_amount, a.outsourcing, pp.plan_id AS pp_id, pp.installment_count, pp.single_amount,
           pp.regular_amount, pp.plan_balance, pp.is_partial, pp.from_portal, pp.from_gateway
    FROM pay JOIN fa ON pay.transaction_id = fa.transaction_id
    JOIN versions a ON fa.account_id = a.account_id
    JOIN kept k ON a.portfolio_id = k.portfolio_id
    LEFT JOIN payment_plan pp ON fa.plan_id = pp.plan_id
),
ledger AS (
    SELECT DISTINCT posted, paid, CAST(created_at + INTERVAL 8 HOUR AS DATE) AS created, date_trunc('month', created_at) AS created_month,
           account_id, account_number, card_number, portfolio_name, reporting_name AS portfolio, stage, business, transaction_id, pp_id,
           debt_amount, outstanding_amount, amount, coalesce(channel, method) AS payment_channel, transaction_type,
           CASE WHEN outsourcing = 1 THEN 'Outsource' ELSE 'In House' END AS unit,
           CASE WHEN from_portal = 1 THEN 'Payment Portal' WHEN from_gateway = 1 THEN 'Payment Gateway' ELSE ' Tele Calling' END AS pp_channel,
           CASE WHEN installment_count = 1 THEN single_amount ELSE regular_amount END AS installment_amount, plan_balance,
           CASE WHEN pp_id IS NOT NULL THEN
                CASE WHEN installment_count > 1 THEN 'Installments'
                     WHEN installment_count = 1 AND lower(rtrim(is_partial)) = 'no' THEN 'Full Settlement'
                     WHEN installment_count = 1 AND (lower(rtrim(is_partial)) = 'yes' OR is_partial IS NULL) THEN 'One Off Payment' END
            WHEN amount <= 0 OR debt_amount < 1.5 * amount THEN 'Full Settlement' ELSE 'Installments' END AS payment_type,
           CASE WHEN balance <= 0 OR amount <= 0 OR balance < 1.5 * amount THEN 'Yes' ELSE 'No' END AS settled
    FROM joined
),
valid AS (
    SELECT * FROM agency_assignment WHERE effective_start <= TIMESTAMP '2026-01-31 23:59:59' AND (effective_end IS NULL OR effective_end > TIMESTAMP '2026-01-31 23:59:59')
),
newest AS (SELECT account_id, max(started_at) AS s FROM valid GROUP BY account_id),
holding AS (
    SELECT valid.account_id, valid.agency_name FROM valid JOIN newest ON valid.account_id = newest.account_id AND valid.started_at = newest.s
    WHERE lower(rtrim(valid.status)) = 'in progress' AND valid.ended_at IS NULL
),
paid AS (SELECT account_id, true AS has_rows, sum(amount) AS payments FROM ledger GROUP BY account_id),
snapshot AS (
    SELECT p.reporting_name AS portfolio, a.account_id, a.stage, a.outstanding_balance,
           coalesce(h.agency_name, CASE WHEN lower(rtrim(a.stage)) = 'outsourcing' THEN 'RESTING' ELSE 'HOUSE' END) AS agency,
           CASE WHEN a.outsourcing = 1 THEN 'Outsource' ELSE 'In House' END AS unit,
           CASE WHEN paid.has_rows THEN paid.payments ELSE 0 END AS payments
    FROM versions a JOIN portfolio p ON a.portfolio_id = p.portfolio_id
    LEFT JOIN holding h ON a.account_id = h.account_id LEFT JOIN paid ON a.account_id = paid.account_id
    WHERE lower(rtrim(p.is_servicing)) = 'no' AND p.reporting_name IS NOT NULL AND lower(p.reporting_name) NOT LIKE '%svc%'
),
labelled AS (
    SELECT * EXCLUDE (agency),
           CASE WHEN closed AND payments <> 0 THEN CASE unit WHEN 'In House' THEN 'SETTLED IN HOUSE' ELSE 'SETTLED OUTSOURCE' END
                WHEN unit = 'In House' THEN 'HOUSE' WHEN lower(rtrim(agency)) = 'house' THEN 'RESTING' ELSE agency END AS agency
    FROM (SELECT *, coalesce(lower(rtrim(stage)) IN ('closed', 'pending close review', 'pending paid review'), false) AS closed FROM snapshot)
    WHERE NOT (closed AND coalesce(payments = 0, false))
),
outputs AS (
    SELECT 'ledger' AS output, portfolio, business, NULL AS agency, unit, payment_type, NULL AS stage, account_id, transaction_id, NULL AS accounts,
           NULL AS outstanding_balance, amount AS payments, NULL AS agencies, NULL AS in_house
    FROM ledger
    UNION ALL BY NAME
    SELECT 'snapshot' AS output, portfolio, agency, unit, stage, account_id, outstanding_balance, payments FROM snapshot
    UNION ALL BY NAME
    SELECT 'monthly' AS output, min(portfolio) AS portfolio, business, sum(CASE unit WHEN 'Outsource' THEN amount ELSE 0 END) AS agencies,
           sum(CASE unit WHEN 'In House' THEN amount ELSE 0 END) AS in_house
    FROM ledger GROUP BY lower(rtrim(portfolio)), business
    UNION ALL BY NAME
    SELECT 'agency' AS output, min(portfolio) AS portfolio, min(agency) AS agency, unit, count(*) AS accounts,
           sum(outstanding_balance) AS outstanding_balance, sum(payments) AS payments
    FROM labelled GROUP BY lower(rtrim(portfolio)), lower(rtrim(agency)), unit
    UNION ALL BY NAME
    SELECT 'payment_type' AS output, min(portfolio) AS portfolio, unit, payment_type, count(*) AS accounts, sum(amount) AS payments
    FROM ledger GROUP BY lower(rtrim(portfolio)), unit, payment_type
)
SELECT output, portfolio, business, agency, unit, payment_type, stage, account_id, transaction_id, accounts, outstanding_balance, payments,
       agencies, in_house
FROM outputs
