-- Session starts per weekday (Monday = 1) and hour, all 168 cells.
WITH grid AS (
    SELECT CAST(wd AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
    FROM range(1, 8) a(wd), range(0, 24) b(h)
), c AS (
    SELECT CAST(isodow(start_at) AS INTEGER) AS weekday, CAST(hour(start_at) AS INTEGER) AS hour,
           count(*) AS sessions, count(DISTINCT user_id) AS users
    FROM work_sessions GROUP BY 1, 2
)
SELECT g.weekday, g.hour, coalesce(c.sessions, 0)::BIGINT AS sessions, coalesce(c.users, 0)::BIGINT AS users
FROM grid g LEFT JOIN c USING (weekday, hour)
