-- Reset-token issue requests per UTC day, outcome and target user.
WITH r AS (
    SELECT DISTINCT seq, ts, actor_id, email, token FROM token_requests WHERE op = 'issue'
), k AS (
    SELECT r.*, lower(regexp_replace(email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS email_key FROM r
), j AS (
    SELECT k.*, a.role, u.id AS target
    FROM k LEFT JOIN users a ON a.id = k.actor_id LEFT JOIN users u ON u.email = k.email_key
), o AS (
    SELECT ts, target,
           CASE WHEN role IS NULL OR role <> 'admin' THEN 'forbidden'
                WHEN email_key IS NULL OR email_key = '' THEN 'email_required'
                WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 'invalid_email'
                WHEN target IS NULL THEN 'unknown_user' ELSE 'accepted' END AS outcome
    FROM j
)
SELECT CAST(ts AS DATE) AS day, outcome, CASE WHEN outcome = 'accepted' THEN target END AS user_id,
       count(*) AS requests
FROM o GROUP BY 1, 2, 3
