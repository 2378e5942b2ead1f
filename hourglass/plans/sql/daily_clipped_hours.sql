-- Time per user per UTC day with sessions split at midnight, open sessions to 2025-01-01.
WITH s AS (
    SELECT id, user_id, start_at, coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e
    FROM work_sessions
), d AS (
    SELECT id, user_id, start_at, e, unnest(generate_series(CAST(start_at AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS day
    FROM s WHERE e > start_at
), p AS (
    SELECT user_id, CAST(day AS DATE) AS day,
           epoch_us(least(e, CAST(CAST(day AS DATE) + 1 AS TIMESTAMPTZ))) - epoch_us(greatest(start_at, CAST(CAST(day AS DATE) AS TIMESTAMPTZ))) AS m
    FROM d
)
SELECT user_id, day, count(*) AS sessions, sum(m)::BIGINT AS micros FROM p WHERE m > 0 GROUP BY 1, 2
