-- Per user: sessions, active days, open sessions, first and last start.
SELECT u.id AS user_id, u.name, u.is_active, coalesce(a.sessions, 0)::BIGINT AS sessions,
       coalesce(a.active_days, 0)::BIGINT AS active_days, coalesce(a.open_sessions, 0)::BIGINT AS open_sessions,
       a.first_start, a.last_start
FROM users u LEFT JOIN (
    SELECT user_id, count(*) AS sessions, count(DISTINCT CAST(start_at AS DATE)) AS active_days,
           count(*) FILTER (WHERE end_at IS NULL) AS open_sessions, min(start_at) AS first_start,
           max(start_at) AS last_start
    FROM work_sessions GROUP BY 1
) a ON a.user_id = u.id
