-- Peak concurrent sessions per project and UTC day, open sessions to 2025-01-01.
WITH s AS (
    SELECT id, project_id, start_at, coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e FROM work_sessions
), d AS (
    SELECT id, project_id, start_at, e, CAST(unnest(generate_series(CAST(start_at AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM s WHERE e > start_at
), p AS (
    SELECT id, project_id, day, greatest(start_at, CAST(day AS TIMESTAMPTZ)) AS ps, least(e, CAST(day + 1 AS TIMESTAMPTZ)) AS pe FROM d
), ev AS (
    SELECT project_id, day, ps AS t, 1 AS delta, id FROM p UNION ALL SELECT project_id, day, pe, -1, id FROM p
), r AS (
    SELECT *, sum(delta) OVER (PARTITION BY project_id, day ORDER BY t, delta, id ROWS UNBOUNDED PRECEDING) AS depth FROM ev
), pk AS (
    SELECT project_id, day, max(depth) AS peak FROM r WHERE delta = 1 GROUP BY 1, 2
)
SELECT pk.project_id, pk.day, pk.peak::BIGINT AS peak, min(r.t) AS peak_at
FROM pk JOIN r ON r.project_id IS NOT DISTINCT FROM pk.project_id AND r.day = pk.day AND r.depth = pk.peak AND r.delta = 1
GROUP BY 1, 2, 3
