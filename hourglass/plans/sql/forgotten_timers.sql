-- Open sessions running at least 24 hours at 2025-01-01.
SELECT s.id AS session_id, s.user_id, u.email AS user_email, s.project_id, p.name AS project_name, s.start_at,
       epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.start_at) AS open_micros
FROM work_sessions s LEFT JOIN users u ON u.id = s.user_id LEFT JOIN projects p ON p.id = s.project_id
WHERE s.end_at IS NULL AND epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.start_at) >= 86400000000
