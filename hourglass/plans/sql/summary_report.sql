-- Summary report for an admin over 2024-01-01 .. 2024-12-31, as_of 2025-01-01.
WITH sel AS (
    SELECT user_id, project_id,
           epoch_us(coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(start_at) AS us
    FROM work_sessions
    WHERE start_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND start_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), overall AS (
    SELECT 'overall' AS level, NULL::BIGINT AS user_id, NULL::VARCHAR AS user_name,
           NULL::VARCHAR AS user_email, NULL::BOOLEAN AS is_active, NULL::BIGINT AS project_id,
           NULL::VARCHAR AS project_name, NULL::VARCHAR AS status,
           count(*) AS n, coalesce(sum(us::HUGEINT), 0) AS us
    FROM sel
), per_user AS (
    SELECT 'user', u.id, u.name, u.email, u.is_active, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR,
           count(*), sum(s.us::HUGEINT)
    FROM sel s JOIN users u ON u.id = s.user_id
    GROUP BY u.id, u.name, u.email, u.is_active
), per_project AS (
    SELECT 'user_project', s.user_id, NULL::VARCHAR, NULL::VARCHAR, NULL::BOOLEAN, p.id, p.name,
           coalesce(st.name, ''), count(*), sum(s.us::HUGEINT)
    FROM sel s
    JOIN users u ON u.id = s.user_id
    JOIN projects p ON p.id = s.project_id
    LEFT JOIN statuses st ON st.id = p.status_id
    GROUP BY s.user_id, p.id, p.name, st.name
), allrows AS (
    SELECT * FROM overall UNION ALL SELECT * FROM per_user UNION ALL SELECT * FROM per_project
), secs AS (
    SELECT *, trunc(us / 1000000)::BIGINT AS total_seconds FROM allrows
)
SELECT level, user_id, user_name, user_email, is_active, project_id, project_name, status,
       n::BIGINT AS total_sessions, total_seconds,
       printf('%d days, %02d:%02d:%02d', trunc(total_seconds / 86400)::BIGINT,
              trunc((total_seconds % 86400) / 3600)::BIGINT,
              trunc((total_seconds % 3600) / 60)::BIGINT, total_seconds % 60) AS total_durations
FROM secs
