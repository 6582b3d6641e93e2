WITH m AS (
    SELECT p.* FROM payment_plan p JOIN account a ON p.account_id = a.account_id WHERE a.effective_end IS NULL
),
own AS (SELECT account_id, max(lower(rtrim(commission_owner))) AS k FROM m GROUP BY account_id),
st AS (SELECT account_id, max(lower(rtrim(status))) AS k FROM m GROUP BY account_id)
SELECT m.account_id, max(m.created_at) AS last_pp_date,
       CAST(sum(CASE WHEN m.installment_count = 1 THEN m.single_amount ELSE m.regular_amount END) AS DECIMAL(29, 4))
           AS installment_amount,
       CAST(sum(m.plan_balance) AS DECIMAL(29, 4)) AS plan_balance,
       min(CASE WHEN lower(rtrim(m.commission_owner)) = own.k THEN lower(rtrim(m.commission_owner)) END) AS commission_owner,
       min(CASE WHEN lower(rtrim(m.status)) = st.k THEN lower(rtrim(m.status)) END) AS plan_status
FROM m JOIN own ON m.account_id = own.account_id JOIN st ON m.account_id = st.account_id
GROUP BY m.account_id
