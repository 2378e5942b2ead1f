-- Sessions with at least one suspect value at as_of 2025-01-01.
WITH f AS (
    SELECT s.id AS session_id,
           coalesce(s.end_at < s.start_at, false) AS backwards,
           coalesce(s.end_at = s.start_at, false) AS zero_length,
           coalesce(epoch_us(s.end_at) - epoch_us(s.start_at) > 86400000000, false) AS over_24h,
           s.start_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' AS future,
           s.project_id IS NULL AS no_project,
           s.project_id IS NOT NULL AND p.id IS NULL AS unknown_project,
           u.id IS NULL AS unknown_user,
           coalesce(s.created_at < s.start_at, false) AS created_early
    FROM work_sessions s LEFT JOIN users u ON u.id = s.user_id LEFT JOIN projects p ON p.id = s.project_id
)
SELECT * FROM f
WHERE backwards OR zero_length OR over_24h OR future OR no_project OR unknown_project OR unknown_user OR created_early
