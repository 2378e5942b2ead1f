-- Exact interpolated median and 90th percentile of closed session seconds per project.
SELECT project_id, count(*) AS sessions, quantile_cont(d, 0.5) AS median_seconds,
       quantile_cont(d, 0.9) AS p90_seconds, max(d) AS max_seconds
FROM (
    SELECT project_id, (epoch_us(end_at) - epoch_us(start_at)) / 1e6 AS d
    FROM work_sessions WHERE end_at IS NOT NULL AND project_id IS NOT NULL
) GROUP BY 1
