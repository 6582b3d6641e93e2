WITH cur AS (SELECT * FROM agency_assignment WHERE effective_end IS NULL),
s AS (SELECT account_id, max(started_at) AS s FROM cur WHERE started_at IS NOT NULL GROUP BY account_id),
ca AS (
    SELECT cur.account_id, cur.assignment_id, cur.agency_name, cur.started_at
    FROM cur JOIN s ON cur.account_id = s.account_id AND cur.started_at = s.s
    WHERE lower(rtrim(cur.status)) = 'in progress' AND cur.ended_at IS NULL
),
lab AS (
    SELECT a.account_id, a.stage, a.outsourcing,
           CASE WHEN ca.agency_name IS NOT NULL AND ca.started_at IS NOT NULL THEN ca.agency_name
                WHEN lower(rtrim(a.stage)) = 'outsourcing' THEN 'RESTING' ELSE 'HOUSE' END AS agency
    FROM account a LEFT JOIN ca ON a.account_id = ca.account_id
    WHERE a.effective_end IS NULL
)
SELECT account_id, stage, agency, 'TL - ' || agency AS agency_country_specific,
       CASE WHEN outsourcing = 1 THEN 'Outsource' ELSE 'In House' END AS unit
FROM lab
