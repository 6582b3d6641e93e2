SELECT portfolio_id, base_name, reporting_name,
       CASE WHEN lower(reporting_name) LIKE '%svc%' OR lower(rtrim(is_servicing)) = 'yes' THEN 'Debt Servicing'
            ELSE 'Debt Purchase' END AS business
FROM portfolio
WHERE NOT coalesce(lower(rtrim(is_pending_deletion)) = 'yes' AND lower(rtrim(is_test)) = 'yes', false)
  AND base_name IS NOT NULL AND lower(base_name) NOT LIKE '%delet%' AND lower(base_name) NOT LIKE '%dummy%'
