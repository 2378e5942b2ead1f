-- Sessions open at least 24 hours at 2025-01-01, closed at start + 24 hours.
SELECT id AS session_id, user_id, project_id, start_at, start_at + INTERVAL 24 HOUR AS end_at,
       CAST(86400000000 AS BIGINT) AS closed_micros
FROM work_sessions
WHERE end_at IS NULL AND epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(start_at) >= 86400000000
