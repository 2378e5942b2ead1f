-- Gap between each closed session and the same user's next session.
WITH o AS (
    SELECT id, user_id, start_at, end_at,
           lead(id) OVER (PARTITION BY user_id ORDER BY start_at, id) AS next_id,
           lead(start_at) OVER (PARTITION BY user_id ORDER BY start_at, id) AS next_start
    FROM work_sessions
)
SELECT id AS session_id, user_id, next_id AS next_session_id, epoch_us(next_start) - epoch_us(end_at) AS gap_micros
FROM o WHERE end_at IS NOT NULL AND next_id IS NOT NULL
