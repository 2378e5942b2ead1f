-- Rows removed when no user or project is given: none.
SELECT 'users' AS table_name, id AS row_id, 'direct' AS cause FROM users WHERE false
