-- Repeats, time span and days of every request log.
SELECT 'session_commands' AS log_name, count(*) AS rows_read, count(DISTINCT seq) AS requests, count(*) - count(DISTINCT seq) AS repeats, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS days FROM session_commands
UNION ALL SELECT 'login_attempts', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq), min(ts), max(ts), count(DISTINCT CAST(ts AS DATE)) FROM login_attempts
UNION ALL SELECT 'user_requests', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq), min(ts), max(ts), count(DISTINCT CAST(ts AS DATE)) FROM user_requests
UNION ALL SELECT 'project_requests', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq), min(ts), max(ts), count(DISTINCT CAST(ts AS DATE)) FROM project_requests
UNION ALL SELECT 'token_requests', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq), min(ts), max(ts), count(DISTINCT CAST(ts AS DATE)) FROM token_requests
UNION ALL SELECT 'api_requests', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq), min(ts), max(ts), count(DISTINCT CAST(ts AS DATE)) FROM api_requests
