SELECT 'account' AS table_name, max(effective_start) AS last_loaded_at FROM account WHERE effective_end IS NULL
UNION ALL
SELECT 'agency_assignment' AS table_name, max(effective_start) AS last_loaded_at FROM agency_assignment WHERE effective_end IS NULL
UNION ALL
SELECT 'batch' AS table_name, max(effective_start) AS last_loaded_at FROM batch
UNION ALL
SELECT 'payment_allocation' AS table_name, max(effective_start) AS last_loaded_at FROM payment_allocation
UNION ALL
SELECT 'payment_plan' AS table_name, max(effective_start) AS last_loaded_at FROM payment_plan
UNION ALL
SELECT 'payment_transaction' AS table_name, max(effective_start) AS last_loaded_at FROM payment_transaction
UNION ALL
SELECT 'phone_call' AS table_name, max(effective_start) AS last_loaded_at FROM phone_call
UNION ALL
SELECT 'portfolio' AS table_name, max(effective_start) AS last_loaded_at FROM portfolio
UNION ALL
SELECT 'contact' AS table_name, max(effective_start) AS last_loaded_at FROM contact
UNION ALL
SELECT 'email' AS table_name, max(effective_start) AS last_loaded_at FROM email
UNION ALL
SELECT 'phone' AS table_name, max(effective_start) AS last_loaded_at FROM phone
UNION ALL
SELECT 'task' AS table_name, max(effective_start) AS last_loaded_at FROM task
