-- Constraint violations of the state tables.
SELECT 'users' AS table_name, 'pk' AS constraint_name, id AS row_id FROM users WHERE id IS NULL OR id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'statuses', 'pk', id FROM statuses WHERE id IS NULL OR id IN (SELECT id FROM statuses GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'projects', 'pk', id FROM projects WHERE id IS NULL OR id IN (SELECT id FROM projects GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'work_sessions', 'pk', id FROM work_sessions WHERE id IS NULL OR id IN (SELECT id FROM work_sessions GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'reset_tokens', 'pk', id FROM reset_tokens WHERE id IS NULL OR id IN (SELECT id FROM reset_tokens GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'users', 'not_null', id FROM users WHERE name IS NULL OR email IS NULL OR role IS NULL OR is_locked IS NULL OR failed_attempts IS NULL
UNION ALL SELECT 'projects', 'not_null', id FROM projects WHERE status_id IS NULL
UNION ALL SELECT 'work_sessions', 'not_null', id FROM work_sessions WHERE user_id IS NULL OR start_at IS NULL
UNION ALL SELECT 'reset_tokens', 'not_null', id FROM reset_tokens WHERE user_id IS NULL OR token_hash IS NULL OR expires_at IS NULL OR is_used IS NULL
UNION ALL SELECT 'statuses', 'not_null', id FROM statuses WHERE name IS NULL
UNION ALL SELECT 'users', 'unique_email', id FROM users WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'statuses', 'unique_status_name', id FROM statuses WHERE name IN (SELECT name FROM statuses GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'reset_tokens', 'unique_token_hash', id FROM reset_tokens WHERE token_hash IN (SELECT token_hash FROM reset_tokens GROUP BY token_hash HAVING count(*) > 1)
UNION ALL SELECT 'users', 'name_length', id FROM users WHERE length(name) > 50
UNION ALL SELECT 'projects', 'name_length', id FROM projects WHERE length(name) > 255
UNION ALL SELECT 'users', 'email_length', id FROM users WHERE length(email) > 255
UNION ALL SELECT 'users', 'failed_attempts_non_negative', id FROM users WHERE failed_attempts < 0
UNION ALL SELECT 'work_sessions', 'fk_user', id FROM work_sessions WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'reset_tokens', 'fk_user', id FROM reset_tokens WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'work_sessions', 'fk_project', id FROM work_sessions WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects)
UNION ALL SELECT 'projects', 'fk_status', id FROM projects WHERE status_id NOT IN (SELECT id FROM statuses)
UNION ALL SELECT 'work_sessions', 'one_open_session', id FROM work_sessions WHERE end_at IS NULL AND user_id IN (SELECT user_id FROM work_sessions WHERE end_at IS NULL GROUP BY 1 HAVING count(*) > 1)
