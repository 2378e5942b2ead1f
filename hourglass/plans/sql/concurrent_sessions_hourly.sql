-- Sessions and users running at each whole UTC hour up to 2025-01-01.
WITH s AS (
    SELECT user_id, start_at, coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e FROM work_sessions
), h AS (
    SELECT user_id, unnest(generate_series(
        CASE WHEN date_trunc('hour', start_at) < start_at THEN date_trunc('hour', start_at) + INTERVAL 1 HOUR ELSE date_trunc('hour', start_at) END,
        least(date_trunc('hour', e - INTERVAL 1 MICROSECOND), TIMESTAMPTZ '2025-01-01 00:00:00+00'),
        INTERVAL 1 HOUR)) AS hour
    FROM s WHERE e > start_at
)
SELECT hour, count(*) AS running, count(DISTINCT user_id) AS users FROM h GROUP BY 1
