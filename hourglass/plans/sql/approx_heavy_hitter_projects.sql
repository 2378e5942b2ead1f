-- Projects with at least 1% of the sessions that have a project.
WITH c AS (SELECT project_id, count(*) AS est_sessions FROM work_sessions WHERE project_id IS NOT NULL GROUP BY 1)
SELECT project_id, est_sessions FROM c
WHERE est_sessions >= 0.01 * (SELECT count(*) FROM work_sessions WHERE project_id IS NOT NULL)
