-- Closed session lengths over fixed buckets, per project status.
WITH s AS (
    SELECT project_id, epoch_us(end_at) - epoch_us(start_at) AS d
    FROM work_sessions WHERE end_at IS NOT NULL
)
SELECT st.name AS status_name,
       CASE WHEN d < 0 THEN 'negative' WHEN d = 0 THEN 'zero'
            WHEN d <= 900000000 THEN 'under_15m' WHEN d <= 3600000000 THEN '15m_1h'
            WHEN d <= 14400000000 THEN '1h_4h' WHEN d <= 28800000000 THEN '4h_8h'
            WHEN d <= 86400000000 THEN '8h_24h' ELSE 'over_24h' END AS bucket,
       count(*) AS sessions
FROM s LEFT JOIN projects p ON p.id = s.project_id LEFT JOIN statuses st ON st.id = p.status_id
GROUP BY 1, 2
