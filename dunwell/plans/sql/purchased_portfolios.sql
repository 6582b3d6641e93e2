SELECT portfolio_id, reporting_name,
       coalesce(reporting_name IS NOT NULL AND lower(reporting_name) NOT LIKE '%svc%', false) AS name_checked
FROM portfolio WHERE lower(rtrim(is_servicing)) = 'no'
