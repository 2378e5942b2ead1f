-- Overlapping session pairs per user, open sessions to 2025-01-01.
WITH iv AS (
    SELECT id, user_id, start_at AS s, coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e
    FROM work_sessions WHERE coalesce(end_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') > start_at
)
SELECT a.user_id, a.id AS first_id, b.id AS second_id,
       epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s)) AS overlap_micros
FROM iv a JOIN iv b ON a.user_id = b.user_id AND a.id < b.id AND a.s < b.e AND b.s < a.e
