-- Projects without a session start in the 30 days up to 2025-01-01.
WITH a AS (
    SELECT project_id,
           count(*) FILTER (WHERE start_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS sessions,
           max(start_at) FILTER (WHERE start_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS last_start,
           count(*) FILTER (WHERE start_at BETWEEN TIMESTAMPTZ '2024-12-02 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00') AS recent
    FROM work_sessions WHERE project_id IS NOT NULL GROUP BY 1
)
SELECT p.id AS project_id, p.name, st.name AS status_name, coalesce(a.sessions, 0)::BIGINT AS sessions, a.last_start
FROM projects p LEFT JOIN a ON a.project_id = p.id LEFT JOIN statuses st ON st.id = p.status_id
WHERE coalesce(a.recent, 0) = 0
