WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY assignment_id ORDER BY effective_start DESC) AS n
    FROM agency_assignment
),
rec AS (
    SELECT assignment_id, bool_or(coalesce(lower(rtrim(status)) = 'recalled', false)) AS recalled
    FROM agency_assignment GROUP BY assignment_id
),
p AS (
    SELECT r.assignment_id, r.account_id, r.agency_name,
           date_trunc('month', CAST(r.started_at + INTERVAL 8 HOUR AS DATE))::DATE AS placement_month,
           rec.recalled,
           coalesce(r.effective_end IS NULL AND r.ended_at IS NULL AND lower(rtrim(r.status)) = 'in progress', false) AS is_open
    FROM r JOIN rec ON r.assignment_id = rec.assignment_id
    WHERE r.n = 1 AND r.started_at IS NOT NULL
)
SELECT min(agency_name) AS agency, placement_month, count(*) AS placements, count(DISTINCT account_id) AS accounts,
       sum(CASE WHEN recalled THEN 1 ELSE 0 END) AS recalled, sum(CASE WHEN is_open THEN 1 ELSE 0 END) AS open
FROM p GROUP BY lower(rtrim(agency_name)), placement_month
