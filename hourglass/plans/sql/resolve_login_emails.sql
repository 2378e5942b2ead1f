-- Typed login addresses resolved to accounts by exact stored email.
WITH a AS (
    SELECT DISTINCT seq, lower(regexp_replace(email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS email_key
    FROM login_attempts
), k AS (SELECT email_key, count(*) AS attempts FROM a WHERE email_key <> '' GROUP BY 1)
SELECT k.email_key, k.attempts, u.id AS user_id, u.is_active, u.role, u.is_locked
FROM k LEFT JOIN users u ON u.email = k.email_key
