-- The status table after ensuring 'active' and 'inactive' exist.
WITH given(ord, name) AS (VALUES (1, 'active'), (2, 'inactive')),
missing AS (SELECT ord, name FROM given WHERE name NOT IN (SELECT name FROM statuses))
SELECT id, name FROM statuses
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM statuses) + row_number() OVER (ORDER BY ord), name FROM missing
