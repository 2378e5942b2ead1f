-- Every user, admin view, ordered by id.
SELECT row_number() OVER (ORDER BY id) AS position, count(*) OVER () AS total_records,
       id, name, email, role, is_active, created_at, updated_at
FROM users
