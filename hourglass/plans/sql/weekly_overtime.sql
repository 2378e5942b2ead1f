-- User weeks over 40 hours, sessions of known users, open ones to 2025-01-01.
SELECT w.user_id, u.name AS user_name, u.email AS user_email, w.week_start, w.total_seconds,
       w.total_seconds - 144000 AS overtime_seconds
FROM (
    SELECT user_id, CAST(date_trunc('week', start_at) AS DATE) AS week_start,
           trunc(sum(epoch_us(coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(start_at))::HUGEINT / 1000000)::BIGINT AS total_seconds
    FROM work_sessions GROUP BY 1, 2
) w JOIN users u ON u.id = w.user_id
WHERE w.total_seconds > 144000
