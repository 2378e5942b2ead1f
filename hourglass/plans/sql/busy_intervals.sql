-- Maximal busy intervals per user (touching intervals merge), open sessions to 2025-01-01.
WITH iv AS (
    SELECT user_id, start_at AS s, coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e
    FROM work_sessions WHERE coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') > start_at
), m AS (
    SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e FROM iv
), g AS (
    SELECT *, sum(CASE WHEN prev_e IS NULL OR s > prev_e THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m
)
SELECT user_id, min(s) AS interval_start, max(e) AS interval_end, count(*) AS sessions FROM g GROUP BY user_id, grp
