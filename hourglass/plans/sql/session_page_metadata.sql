-- Metadata of page 1 (50 rows) of the admin session listing.
WITH n AS (
    SELECT count(*) AS total FROM work_sessions s JOIN users u ON u.id = s.user_id JOIN projects p ON p.id = s.project_id
)
SELECT CASE WHEN total > 0 THEN 1 ELSE 0 END::BIGINT AS current_page,
       CASE WHEN total > 0 THEN 50 ELSE 0 END::BIGINT AS page_size,
       CASE WHEN total > 0 THEN 1 ELSE 0 END::BIGINT AS first_page,
       CASE WHEN total > 0 THEN ceil(total / 50) ELSE 0 END::BIGINT AS last_page,
       total::BIGINT AS total_records
FROM n
