SELECT 'phone_call.account_id>account.account_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM account p WHERE p.account_id = c.account_id)) AS dangling_rows FROM phone_call c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'payment_plan.account_id>account.account_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM account p WHERE p.account_id = c.account_id)) AS dangling_rows FROM payment_plan c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'agency_assignment.account_id>account.account_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM account p WHERE p.account_id = c.account_id)) AS dangling_rows FROM agency_assignment c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'payment_allocation.account_id>account.account_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM account p WHERE p.account_id = c.account_id)) AS dangling_rows FROM payment_allocation c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'account.portfolio_id>portfolio.portfolio_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM portfolio p WHERE p.portfolio_id = c.portfolio_id)) AS dangling_rows FROM account c WHERE c.portfolio_id IS NOT NULL
UNION ALL
SELECT 'account.batch_id>batch.batch_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM batch p WHERE p.batch_id = c.batch_id)) AS dangling_rows FROM account c WHERE c.batch_id IS NOT NULL
UNION ALL
SELECT 'payment_allocation.transaction_id>payment_transaction.transaction_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM payment_transaction p WHERE p.transaction_id = c.transaction_id)) AS dangling_rows FROM payment_allocation c WHERE c.transaction_id IS NOT NULL
UNION ALL
SELECT 'payment_allocation.plan_id>payment_plan.plan_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM payment_plan p WHERE p.plan_id = c.plan_id)) AS dangling_rows FROM payment_allocation c WHERE c.plan_id IS NOT NULL
UNION ALL
SELECT 'payment_allocation.bank_account_id>ref_code.code_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ref_code p WHERE p.code_id = c.bank_account_id AND p.code_set = 'bank_account')) AS dangling_rows FROM payment_allocation c WHERE c.bank_account_id IS NOT NULL
UNION ALL
SELECT 'dialer_call.wrapup_code_id>ref_code.code_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ref_code p WHERE p.code_id = c.wrapup_code_id AND p.code_set = 'wrapup_code')) AS dangling_rows FROM dialer_call c WHERE c.wrapup_code_id IS NOT NULL
UNION ALL
SELECT 'dialer_call.list_key>dial_list.list_key' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dial_list p WHERE p.list_key = c.list_key)) AS dangling_rows FROM dialer_call c WHERE c.list_key IS NOT NULL
UNION ALL
SELECT 'interaction.call_id>dialer_call.call_id' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dialer_call p WHERE p.call_id = c.call_id)) AS dangling_rows FROM interaction c WHERE c.call_id IS NOT NULL
