SELECT cat.display_name AS wrapup_category, code.display_name AS wrapup_code, count(*) AS calls,
       sum(CASE WHEN c.connected_at IS NOT NULL AND c.connected_at <> TIMESTAMP '1970-01-01 00:00:00' THEN 1 ELSE 0 END) AS connected
FROM dialer_call c
LEFT JOIN ref_code cat ON cat.code_set = 'wrapup_category' AND c.wrapup_category_id = cat.code_id
LEFT JOIN ref_code code ON code.code_set = 'wrapup_code' AND c.wrapup_code_id = code.code_id
GROUP BY 1, 2
