WITH c AS (SELECT placed_at AS s, disconnected_at AS e FROM dialer_call WHERE disconnected_at > placed_at),
part AS (
    SELECT h AS hour, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM c)
),
starts AS (SELECT DISTINCT hour, s AS instant FROM part),
load AS (SELECT t.hour, t.instant, count(*) AS n FROM starts t JOIN part p ON p.hour = t.hour AND p.s <= t.instant AND p.e > t.instant GROUP BY 1, 2),
peak AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, instant) AS r FROM load)
SELECT p.hour, p.n AS peak_calls, p.instant AS peak_at, a.t / 3600000000 AS average_calls
FROM peak p JOIN (SELECT hour, CAST(sum(date_diff('microsecond', s, e)) AS DOUBLE) AS t FROM part GROUP BY 1) a ON a.hour = p.hour
WHERE p.r = 1
