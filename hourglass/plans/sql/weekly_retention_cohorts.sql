-- Weekly cohorts by first session and their activity in later weeks.
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_at) AS DATE) AS week FROM work_sessions),
f AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((uw.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, sz.cohort_size, count(*) AS active
FROM uw JOIN f USING (user_id) JOIN sz USING (cohort_week)
GROUP BY 1, 2, 3
