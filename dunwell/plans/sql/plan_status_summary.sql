SELECT min(status) AS status, installment_count, count(*) AS plans, count(DISTINCT account_id) AS accounts,
       CAST(sum(plan_balance) AS DECIMAL(29, 4)) AS plan_balance
FROM payment_plan GROUP BY lower(rtrim(status)), installment_count
