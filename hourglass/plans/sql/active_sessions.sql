-- Open sessions of known users with elapsed time at 2025-01-01.
WITH s AS (
    SELECT s.id AS session_id, s.project_id, s.user_id, u.name AS user_name, u.email AS user_email, s.start_at,
           epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.start_at) AS us
    FROM work_sessions s JOIN users u ON u.id = s.user_id WHERE s.end_at IS NULL
), r AS (
    SELECT *, (sign(us) * floor((abs(us) + 500000) / 1000000))::BIGINT AS active_seconds FROM s
)
SELECT session_id, project_id, user_id, user_name, user_email, start_at, active_seconds,
       trunc(active_seconds / 60)::BIGINT AS active_minutes
FROM r
