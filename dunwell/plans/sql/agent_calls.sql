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
log AS (
    SELECT CAST(pc.created_at + INTERVAL 8 HOUR AS DATE) AS call_made_date,
           date_trunc('month', CAST(pc.created_at + INTERVAL 8 HOUR AS DATE))::DATE AS call_made_month,
           pc.account_id, a.account_number, a.card_number,
           lpad(CAST(hour(pc.created_at + INTERVAL 8 HOUR) AS VARCHAR), 2, '0') || ':00 to '
               || lpad(CAST(hour(pc.created_at + INTERVAL 8 HOUR) + 1 AS VARCHAR), 2, '0') || ':00'
               AS call_made_time_bucket,
           l.base_name AS portfolio, l.business, pc.owner AS mediator,
           CASE WHEN lower(rtrim(pc.owner)) = 'system admin' OR lower(pc.owner) LIKE '%#%' OR lower(pc.owner) LIKE '%ssis%'
                THEN 'Dialler' ELSE 'Agent' END AS called_by_flag,
           pc.disposition, pc.outcome, pc.effective_start
    FROM phone_call pc
    JOIN account a ON pc.account_id = a.account_id AND a.effective_end IS NULL
    JOIN live l ON a.portfolio_id = l.portfolio_id
    WHERE pc.owner IS NOT NULL
      AND pc.created_at >= TIMESTAMP '2025-12-31 16:00:00' AND pc.created_at < TIMESTAMP '2026-01-31 16:00:00'
)
SELECT call_made_date, call_made_month, account_id, account_number, card_number, call_made_time_bucket, portfolio, business, mediator, called_by_flag, disposition, outcome FROM log WHERE business = 'Debt Purchase' AND called_by_flag = 'Agent' ORDER BY call_made_date
