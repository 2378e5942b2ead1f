-- Time on projects whose status is not exactly 'active' or is missing.
WITH f AS (
    SELECT p.id, p.name, st.name AS status_name FROM projects p LEFT JOIN statuses st ON st.id = p.status_id
    WHERE st.name IS NULL OR st.name <> 'active'
)
SELECT f.id AS project_id, f.name, f.status_name, count(*) AS sessions, count(DISTINCT s.user_id) AS users,
       count(*) FILTER (WHERE s.end_at IS NULL) AS open_sessions,
       trunc(sum(epoch_us(coalesce(s.end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(s.start_at))::HUGEINT / 1000000)::BIGINT AS total_seconds,
       max(s.start_at) AS last_start
FROM work_sessions s JOIN f ON f.id = s.project_id
GROUP BY f.id, f.name, f.status_name
