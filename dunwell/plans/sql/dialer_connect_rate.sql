WITH f AS (
    SELECT CAST(c.placed_at AS DATE) AS call_date, c.calling_mode,
           CASE WHEN (c.calling_mode <> 8 AND c.connected_at IS NOT NULL AND c.connected_at <> TIMESTAMP '1970-01-01 00:00:00')
                  OR (c.calling_mode = 8 AND i.call_id IS NOT NULL) THEN 1 ELSE 0 END AS connected
    FROM dialer_call c
    LEFT JOIN (SELECT call_id FROM interaction WHERE site_id = 1 AND direction = 2 AND connected_ms > 0) i ON c.call_id = i.call_id
)
SELECT call_date, calling_mode, count(*) AS attempts, sum(connected) AS connected,
       CAST(sum(connected) AS DOUBLE) / count(*) AS connect_rate
FROM f GROUP BY 1, 2
