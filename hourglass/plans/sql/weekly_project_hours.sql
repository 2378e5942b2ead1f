-- Sessions, distinct users and time per project per ISO week of start.
SELECT s.project_id, p.name AS project_name, s.week_start, s.sessions, s.users, s.total_seconds
FROM (
    SELECT project_id, CAST(date_trunc('week', start_at) AS DATE) AS week_start, count(*) AS sessions,
           count(DISTINCT user_id) AS users,
           trunc(sum(epoch_us(coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(start_at))::HUGEINT / 1000000)::BIGINT AS total_seconds
    FROM work_sessions GROUP BY 1, 2
) s LEFT JOIN projects p ON p.id = s.project_id
