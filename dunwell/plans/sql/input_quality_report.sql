SELECT 'portfolio' AS table_name, (SELECT count(*) FROM portfolio) AS row_count, (SELECT count(*) FROM portfolio WHERE portfolio_id IS NULL) AS null_key_rows, (SELECT count(*) FROM portfolio) - (SELECT count(*) FROM (SELECT DISTINCT * FROM portfolio)) AS repeated_rows
UNION ALL
SELECT 'ref_code' AS table_name, (SELECT count(*) FROM ref_code) AS row_count, (SELECT count(*) FROM ref_code WHERE code_id IS NULL) AS null_key_rows, (SELECT count(*) FROM ref_code) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ref_code)) AS repeated_rows
UNION ALL
SELECT 'batch' AS table_name, (SELECT count(*) FROM batch) AS row_count, (SELECT count(*) FROM batch WHERE batch_id IS NULL) AS null_key_rows, (SELECT count(*) FROM batch) - (SELECT count(*) FROM (SELECT DISTINCT * FROM batch)) AS repeated_rows
UNION ALL
SELECT 'account' AS table_name, (SELECT count(*) FROM account) AS row_count, (SELECT count(*) FROM account WHERE account_id IS NULL) AS null_key_rows, (SELECT count(*) FROM account) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account)) AS repeated_rows
UNION ALL
SELECT 'phone_call' AS table_name, (SELECT count(*) FROM phone_call) AS row_count, (SELECT count(*) FROM phone_call WHERE call_id IS NULL) AS null_key_rows, (SELECT count(*) FROM phone_call) - (SELECT count(*) FROM (SELECT DISTINCT * FROM phone_call)) AS repeated_rows
UNION ALL
SELECT 'payment_plan' AS table_name, (SELECT count(*) FROM payment_plan) AS row_count, (SELECT count(*) FROM payment_plan WHERE plan_id IS NULL) AS null_key_rows, (SELECT count(*) FROM payment_plan) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_plan)) AS repeated_rows
UNION ALL
SELECT 'agency_assignment' AS table_name, (SELECT count(*) FROM agency_assignment) AS row_count, (SELECT count(*) FROM agency_assignment WHERE assignment_id IS NULL) AS null_key_rows, (SELECT count(*) FROM agency_assignment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agency_assignment)) AS repeated_rows
UNION ALL
SELECT 'payment_transaction' AS table_name, (SELECT count(*) FROM payment_transaction) AS row_count, (SELECT count(*) FROM payment_transaction WHERE transaction_id IS NULL) AS null_key_rows, (SELECT count(*) FROM payment_transaction) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transaction)) AS repeated_rows
UNION ALL
SELECT 'payment_allocation' AS table_name, (SELECT count(*) FROM payment_allocation) AS row_count, (SELECT count(*) FROM payment_allocation WHERE allocation_id IS NULL) AS null_key_rows, (SELECT count(*) FROM payment_allocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_allocation)) AS repeated_rows
UNION ALL
SELECT 'dialer_call' AS table_name, (SELECT count(*) FROM dialer_call) AS row_count, (SELECT count(*) FROM dialer_call WHERE call_id IS NULL) AS null_key_rows, (SELECT count(*) FROM dialer_call) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dialer_call)) AS repeated_rows
UNION ALL
SELECT 'dial_list' AS table_name, (SELECT count(*) FROM dial_list) AS row_count, (SELECT count(*) FROM dial_list WHERE list_key IS NULL) AS null_key_rows, (SELECT count(*) FROM dial_list) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dial_list)) AS repeated_rows
UNION ALL
SELECT 'interaction' AS table_name, (SELECT count(*) FROM interaction) AS row_count, (SELECT count(*) FROM interaction WHERE call_id IS NULL) AS null_key_rows, (SELECT count(*) FROM interaction) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interaction)) AS repeated_rows
