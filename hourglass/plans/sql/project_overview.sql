-- Projects with a known status, closed time and (admin view) open sessions at 2025-01-01.
WITH c AS (
    SELECT project_id, sum(epoch_us(end_at) - epoch_us(start_at))::HUGEINT AS us
    FROM work_sessions WHERE end_at IS NOT NULL AND project_id IS NOT NULL GROUP BY 1
), o AS (
    SELECT s.project_id,
           list(struct_pack(project_id := s.project_id, user_id := s.user_id, user_name := u.name, user_email := u.email,
                            start_at := s.start_at,
                            active_minutes := trunc((sign(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.start_at))
                                * floor((abs(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.start_at)) + 500000) / 1000000)) / 60)::BIGINT)
                ORDER BY s.start_at, s.user_id, s.id) AS active_sessions
    FROM work_sessions s JOIN users u ON u.id = s.user_id WHERE s.end_at IS NULL AND s.project_id IS NOT NULL GROUP BY 1
), p AS (
    SELECT p.id AS project_id, p.name, p.status_id, st.name AS status_name,
           coalesce((sign(c.us) * floor((abs(c.us) + 500000) / 1000000))::BIGINT, 0) AS total_seconds,
           coalesce(o.active_sessions, []) AS active_sessions
    FROM projects p JOIN statuses st ON st.id = p.status_id LEFT JOIN c ON c.project_id = p.id
    LEFT JOIN o ON o.project_id = p.id
)
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, project_id) AS position, count(*) OVER () AS project_count,
       project_id, name, status_id, status_name, total_seconds,
       printf('%02d minutes', trunc(total_seconds / 60)::BIGINT) AS total_durations, active_sessions
FROM p
