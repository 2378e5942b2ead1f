-- Addresses with 5 failed logins within 15 minutes.
WITH f AS (
    SELECT DISTINCT seq, ts, lower(regexp_replace(email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k
    FROM login_attempts WHERE NOT password_ok
), c AS (
    SELECT a.k, a.seq, a.ts, (SELECT count(*) FROM f b WHERE b.k = a.k AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 15 MINUTE) AS cnt
    FROM f a WHERE a.k <> ''
)
SELECT k AS email_key, max(cnt) AS max_failures, min(ts) FILTER (WHERE cnt >= 5) AS first_flag_at, count(*) AS total_failures
FROM c GROUP BY 1 HAVING max(cnt) >= 5
