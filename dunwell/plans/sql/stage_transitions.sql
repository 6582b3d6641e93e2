WITH v AS (
    SELECT account_id, effective_start, lower(rtrim(stage)) AS to_stage,
           lag(lower(rtrim(stage))) OVER (PARTITION BY account_id ORDER BY effective_start) AS from_stage,
           row_number() OVER (PARTITION BY account_id ORDER BY effective_start) AS n
    FROM account
)
SELECT date_trunc('month', CAST(effective_start + INTERVAL 8 HOUR AS DATE))::DATE AS month, from_stage, to_stage,
       count(*) AS transitions, count(DISTINCT account_id) AS accounts
FROM v WHERE n > 1 AND from_stage IS DISTINCT FROM to_stage
GROUP BY 1, 2, 3
