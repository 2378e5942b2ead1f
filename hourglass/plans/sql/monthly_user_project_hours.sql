-- Closed time per user, project and month with dimension names.
SELECT s.user_id, u.name AS user_name, s.project_id, p.name AS project_name, st.name AS status_name,
       s.month, s.sessions, s.total_seconds
FROM (
    SELECT user_id, project_id, CAST(date_trunc('month', start_at) AS DATE) AS month, count(*) AS sessions,
           trunc(sum(epoch_us(end_at) - epoch_us(start_at))::HUGEINT / 1000000)::BIGINT AS total_seconds
    FROM work_sessions WHERE end_at IS NOT NULL AND project_id IS NOT NULL GROUP BY 1, 2, 3
) s
LEFT JOIN users u ON u.id = s.user_id
LEFT JOIN projects p ON p.id = s.project_id
LEFT JOIN statuses st ON st.id = p.status_id
