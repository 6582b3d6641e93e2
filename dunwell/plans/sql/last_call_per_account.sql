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
ids AS (
    SELECT DISTINCT a.account_id FROM account a JOIN live l ON a.portfolio_id = l.portfolio_id
    WHERE a.effective_end IS NULL
),
c AS (SELECT pc.* FROM phone_call pc JOIN ids ON pc.account_id = ids.account_id),
t AS (SELECT account_id, max(created_at) AS t FROM c GROUP BY account_id)
SELECT c.account_id, t.t AS last_call_made_date, lower(rtrim(coalesce(c.owner, ''))) AS last_called_by,
       max(lower(rtrim(coalesce(c.outcome, '')))) AS last_call_outcome,
       max(lower(rtrim(coalesce(c.disposition, '')))) AS last_call_disposition, '' AS call_type
FROM c JOIN t ON c.account_id = t.account_id AND c.created_at = t.t
GROUP BY c.account_id, t.t, lower(rtrim(coalesce(c.owner, '')))
