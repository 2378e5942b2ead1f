-- Rows and loaded columns of the five state tables (users without password_hash).
SELECT 'statuses' AS table_name, count(*) AS rows, 2 AS columns FROM statuses
UNION ALL SELECT 'users', count(*), 10 FROM users
UNION ALL SELECT 'projects', count(*), 4 FROM projects
UNION ALL SELECT 'work_sessions', count(*), 7 FROM work_sessions
UNION ALL SELECT 'reset_tokens', count(*), 5 FROM reset_tokens
