-- Statuses numbered by id.
SELECT row_number() OVER (ORDER BY id) AS position, id, name FROM statuses
