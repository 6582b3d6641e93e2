WITH v AS (
    SELECT assignment_id, account_id, agency_name, status, started_at, ended_at, effective_start, effective_end
    FROM agency_assignment
    WHERE effective_start <= TIMESTAMP '2026-01-31 23:59:59'
      AND (effective_end IS NULL OR effective_end > TIMESTAMP '2026-01-31 23:59:59')
),
s AS (SELECT account_id, max(started_at) AS s FROM v GROUP BY account_id)
SELECT v.*, coalesce(v.started_at = s.s AND lower(rtrim(v.status)) = 'in progress' AND v.ended_at IS NULL, false) AS holds
FROM v LEFT JOIN s ON v.account_id = s.account_id
