-- Logged, busy (union) and double-booked time per user and ISO week, open sessions to 2025-01-01.
WITH iv AS (
    SELECT user_id, start_at AS s, coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e
    FROM work_sessions WHERE coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') > start_at
), m AS (
    SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e FROM iv
), g AS (
    SELECT *, sum(CASE WHEN prev_e IS NULL OR s > prev_e THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m
), merged AS (
    SELECT user_id, min(s) AS s, max(e) AS e FROM g GROUP BY user_id, grp
), lw AS (
    SELECT user_id, s, e, CAST(unnest(generate_series(date_trunc('week', s), date_trunc('week', e - INTERVAL 1 MICROSECOND), INTERVAL 7 DAY)) AS DATE) AS week_start FROM iv
), bw AS (
    SELECT user_id, s, e, CAST(unnest(generate_series(date_trunc('week', s), date_trunc('week', e - INTERVAL 1 MICROSECOND), INTERVAL 7 DAY)) AS DATE) AS week_start FROM merged
), logged AS (
    SELECT user_id, week_start, count(*) AS sessions,
           sum(epoch_us(least(e, CAST(week_start + 7 AS TIMESTAMPTZ))) - epoch_us(greatest(s, CAST(week_start AS TIMESTAMPTZ))))::BIGINT AS logged_micros
    FROM lw GROUP BY 1, 2
), busy AS (
    SELECT user_id, week_start,
           sum(epoch_us(least(e, CAST(week_start + 7 AS TIMESTAMPTZ))) - epoch_us(greatest(s, CAST(week_start AS TIMESTAMPTZ))))::BIGINT AS busy_micros
    FROM bw GROUP BY 1, 2
)
SELECT l.user_id, l.week_start, l.sessions, l.logged_micros, b.busy_micros, l.logged_micros - b.busy_micros AS double_booked_micros
FROM logged l JOIN busy b USING (user_id, week_start)
