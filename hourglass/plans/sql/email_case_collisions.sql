-- Accounts whose emails collide once trimmed and lowercased.
WITH u AS (
    SELECT id, email, lower(regexp_replace(email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized
    FROM users
)
SELECT normalized, count(*) AS accounts, list(id ORDER BY id) AS user_ids, min(id) FILTER (WHERE email = normalized) AS reachable_id
FROM u GROUP BY 1 HAVING count(*) >= 2
