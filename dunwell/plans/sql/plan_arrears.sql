WITH plan AS (
    SELECT plan_id, (created_at + INTERVAL 8 HOUR)::DATE AS opened, installment_count AS n,
           CASE WHEN installment_count = 1 THEN single_amount ELSE regular_amount END AS amount
    FROM payment_plan WHERE created_at IS NOT NULL AND installment_count >= 1
),
due AS (
    SELECT * FROM (
        SELECT plan_id, amount, CAST(k AS INTEGER) AS installment_no, (opened + to_months(CAST(k AS INTEGER)))::DATE AS due_date
        FROM (SELECT *, unnest(range(1, n + 1)) AS k FROM plan WHERE amount > 0)
    ) WHERE due_date <= DATE '2026-07-02'
),
money AS (
    SELECT al.plan_id, (t.posted_at + INTERVAL 8 HOUR)::DATE AS day, sum(al.allocated_amount) AS amount
    FROM payment_allocation al JOIN payment_transaction t ON t.transaction_id = al.transaction_id
    WHERE lower(rtrim(t.transaction_type)) = 'payment' AND al.allocated_amount > 0 AND al.plan_id IS NOT NULL
      AND (t.posted_at + INTERVAL 8 HOUR)::DATE <= DATE '2026-07-02'
    GROUP BY 1, 2
),
so_far AS (SELECT plan_id, day, sum(amount) OVER (PARTITION BY plan_id ORDER BY day) AS total FROM money),
filled AS (
    SELECT d.plan_id, d.installment_no, d.due_date, d.amount,
           min(CASE WHEN s.total >= d.amount * d.installment_no THEN s.day END) AS settled_on,
           greatest(least(coalesce(max(s.total), 0) - d.amount * (d.installment_no - 1), d.amount), 0) AS paid
    FROM due d LEFT JOIN so_far s ON s.plan_id = d.plan_id GROUP BY d.plan_id, d.installment_no, d.due_date, d.amount
)
SELECT plan_id, installment_no, due_date, amount, CAST(paid AS DECIMAL(29, 4)) AS paid, settled_on,
       greatest(date_diff('day', due_date, coalesce(settled_on, DATE '2026-07-02')), 0) AS days_late
FROM filled
