WITH k AS (
    SELECT lower(rtrim(portfolio)) AS portfolio, list_key,
           sum(CASE WHEN lower(rtrim(list_type)) = 'main' THEN 1 ELSE 0 END) AS n_main,
           sum(CASE WHEN lower(rtrim(list_type)) = 'manual' THEN 1 ELSE 0 END) AS n_manual
    FROM dial_list WHERE portfolio IS NOT NULL GROUP BY 1, 2
)
SELECT portfolio, count(*) FILTER (WHERE n_main > 0) AS main_keys, count(*) FILTER (WHERE n_manual > 0) AS manual_keys,
       count(*) FILTER (WHERE n_main > 0 AND n_manual > 0) AS both_keys,
       count(*) FILTER (WHERE n_main > 1 OR n_manual > 1) AS repeated_keys
FROM k GROUP BY portfolio
