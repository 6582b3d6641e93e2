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
)
SELECT min(l.display_name) AS portfolio, l.business,
       CASE WHEN a.outsourcing = 1 THEN 'Outsource' ELSE 'In House' END AS unit,
       count(*) AS accounts, CAST(sum(a.debt_amount) AS DECIMAL(29, 4)) AS debt_amount,
       CAST(sum(a.outstanding_balance) AS DECIMAL(29, 4)) AS outstanding_balance
FROM account a JOIN live l ON a.portfolio_id = l.portfolio_id
WHERE a.effective_end IS NULL
GROUP BY lower(rtrim(l.display_name)), l.business, CASE WHEN a.outsourcing = 1 THEN 'Outsource' ELSE 'In House' END
