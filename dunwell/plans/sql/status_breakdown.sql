WITH v AS (
    SELECT a.account_id, a.stage, p.reporting_name FROM account a JOIN portfolio p ON a.portfolio_id = p.portfolio_id
    WHERE a.effective_start <= TIMESTAMP '2026-01-31 23:59:59'
      AND (a.effective_end IS NULL OR a.effective_end > TIMESTAMP '2026-01-31 23:59:59')
      AND lower(rtrim(p.is_servicing)) = 'no' AND p.reporting_name IS NOT NULL AND lower(p.reporting_name) NOT LIKE '%svc%'
),
asg AS (
    SELECT * FROM agency_assignment
    WHERE effective_start <= TIMESTAMP '2026-01-31 23:59:59'
      AND (effective_end IS NULL OR effective_end > TIMESTAMP '2026-01-31 23:59:59')
),
s AS (SELECT account_id, max(started_at) AS s FROM asg GROUP BY account_id),
h AS (SELECT asg.account_id, count(*) AS n FROM asg JOIN s ON asg.account_id = s.account_id AND asg.started_at = s.s
      WHERE lower(rtrim(asg.status)) = 'in progress' AND asg.ended_at IS NULL GROUP BY asg.account_id),
w AS (SELECT v.*, coalesce(h.n, 1) AS weight FROM v LEFT JOIN h ON v.account_id = h.account_id
      WHERE v.stage IS NOT NULL
        AND lower(rtrim(v.stage)) NOT IN ('closed', 'pending close review', 'pending paid review', 'outsourcing'))
SELECT DATE '2026-01-01' AS reporting_month, 'Testland' AS country, min(reporting_name) AS portfolio,
       'Debt Purchase' AS business, min(stage) AS status, sum(weight) AS accounts
FROM w GROUP BY lower(rtrim(reporting_name)), lower(rtrim(stage))
ORDER BY portfolio, status
