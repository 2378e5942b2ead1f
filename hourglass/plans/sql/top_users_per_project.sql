-- Ten users with the most closed time per project.
WITH a AS (
    SELECT project_id, user_id, count(*) AS sessions,
           trunc(sum(epoch_us(end_at) - epoch_us(start_at))::HUGEINT / 1000000)::BIGINT AS total_seconds
    FROM work_sessions WHERE end_at IS NOT NULL AND project_id IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY project_id ORDER BY total_seconds DESC, user_id) AS INTEGER) AS rank FROM a
)
SELECT r.project_id, r.rank, r.user_id, u.name AS user_name, r.sessions, r.total_seconds
FROM r LEFT JOIN users u ON u.id = r.user_id WHERE rank <= 10
