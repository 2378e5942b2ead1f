-- Five projects with the most closed time per calendar month.
WITH a AS (
    SELECT CAST(date_trunc('month', start_at) AS DATE) AS month, project_id, count(DISTINCT user_id) AS users,
           trunc(sum(epoch_us(end_at) - epoch_us(start_at))::HUGEINT / 1000000)::BIGINT AS total_seconds
    FROM work_sessions WHERE end_at IS NOT NULL AND project_id IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_seconds DESC, project_id) AS INTEGER) AS rank FROM a
)
SELECT r.month, r.rank, r.project_id, p.name AS project_name, r.users, r.total_seconds
FROM r LEFT JOIN projects p ON p.id = r.project_id WHERE rank <= 5
