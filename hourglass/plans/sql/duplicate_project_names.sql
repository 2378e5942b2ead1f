-- Project names equal after trimming and lowercasing.
WITH p AS (
    SELECT id, name, lower(regexp_replace(name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized
    FROM projects
)
SELECT normalized, count(*) AS projects, count(DISTINCT name) AS spellings, list(id ORDER BY id) AS project_ids
FROM p WHERE normalized IS NOT NULL AND normalized <> '' GROUP BY 1 HAVING count(*) >= 2
