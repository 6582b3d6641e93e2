WITH cur AS (SELECT * FROM agency_assignment WHERE effective_end IS NULL),
s AS (SELECT account_id, max(started_at) AS s FROM cur WHERE started_at IS NOT NULL GROUP BY account_id),
ca AS (
    SELECT cur.account_id, cur.assignment_id, cur.agency_name, cur.started_at
    FROM cur JOIN s ON cur.account_id = s.account_id AND cur.started_at = s.s
    WHERE lower(rtrim(cur.status)) = 'in progress' AND cur.ended_at IS NULL
)
SELECT * FROM ca
