-- Sessions and time per user per UTC day of start, open sessions to 2025-01-01.
SELECT user_id, CAST(start_at AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE end_at IS NULL) AS open_sessions,
       trunc(sum(epoch_us(coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(start_at))::HUGEINT / 1000000)::BIGINT AS total_seconds
FROM work_sessions GROUP BY 1, 2
