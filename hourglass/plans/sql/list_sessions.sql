-- Every session with a known user and project, newest first, admin view without filters.
WITH m AS (
    SELECT s.id AS session_id, s.user_id, u.name AS user_name, u.email AS user_email, u.is_active AS user_is_active,
           s.project_id, p.name AS project_name,
           CASE WHEN st.id IS NULL THEN 0 ELSE p.status_id END AS project_status_id,
           coalesce(st.name, '') AS project_status_name, s.start_at, s.end_at, coalesce(s.note, '') AS note,
           s.created_at, CASE WHEN s.end_at IS NULL THEN 'active' ELSE 'inactive' END AS status
    FROM work_sessions s JOIN users u ON u.id = s.user_id JOIN projects p ON p.id = s.project_id
    LEFT JOIN statuses st ON st.id = p.status_id
)
SELECT row_number() OVER (ORDER BY start_at DESC, session_id DESC) AS position, count(*) OVER () AS total_records, *
FROM m
