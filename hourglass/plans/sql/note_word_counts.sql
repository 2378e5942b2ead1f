-- Word frequencies in session notes (lowercased runs of letters and digits).
WITH w AS (
    SELECT id, user_id, unnest(regexp_extract_all(lower(note), '[\pL\pN]+')) AS word
    FROM work_sessions WHERE note IS NOT NULL
)
SELECT word, count(*) AS occurrences, count(DISTINCT id) AS sessions, count(DISTINCT user_id) AS users
FROM w GROUP BY 1
