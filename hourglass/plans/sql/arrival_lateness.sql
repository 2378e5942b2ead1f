-- Arrival lateness per request log.
SELECT 'session_commands' AS log_name, count(*) AS requests, count(*) FILTER (WHERE lateness > 0) AS late_requests,
       count(*) FILTER (WHERE lateness > 60000000) AS over_1m, count(*) FILTER (WHERE lateness > 3600000000) AS over_1h,
       count(*) FILTER (WHERE lateness > 86400000000) AS over_1d, coalesce(max(lateness), 0)::BIGINT AS max_lateness_micros
FROM (SELECT greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0), 0) AS lateness
      FROM (SELECT DISTINCT seq, ts FROM session_commands))
UNION ALL
SELECT 'login_attempts' AS log_name, count(*) AS requests, count(*) FILTER (WHERE lateness > 0) AS late_requests,
       count(*) FILTER (WHERE lateness > 60000000) AS over_1m, count(*) FILTER (WHERE lateness > 3600000000) AS over_1h,
       count(*) FILTER (WHERE lateness > 86400000000) AS over_1d, coalesce(max(lateness), 0)::BIGINT AS max_lateness_micros
FROM (SELECT greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0), 0) AS lateness
      FROM (SELECT DISTINCT seq, ts FROM login_attempts))
UNION ALL
SELECT 'user_requests' AS log_name, count(*) AS requests, count(*) FILTER (WHERE lateness > 0) AS late_requests,
       count(*) FILTER (WHERE lateness > 60000000) AS over_1m, count(*) FILTER (WHERE lateness > 3600000000) AS over_1h,
       count(*) FILTER (WHERE lateness > 86400000000) AS over_1d, coalesce(max(lateness), 0)::BIGINT AS max_lateness_micros
FROM (SELECT greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0), 0) AS lateness
      FROM (SELECT DISTINCT seq, ts FROM user_requests))
UNION ALL
SELECT 'project_requests' AS log_name, count(*) AS requests, count(*) FILTER (WHERE lateness > 0) AS late_requests,
       count(*) FILTER (WHERE lateness > 60000000) AS over_1m, count(*) FILTER (WHERE lateness > 3600000000) AS over_1h,
       count(*) FILTER (WHERE lateness > 86400000000) AS over_1d, coalesce(max(lateness), 0)::BIGINT AS max_lateness_micros
FROM (SELECT greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0), 0) AS lateness
      FROM (SELECT DISTINCT seq, ts FROM project_requests))
UNION ALL
SELECT 'token_requests' AS log_name, count(*) AS requests, count(*) FILTER (WHERE lateness > 0) AS late_requests,
       count(*) FILTER (WHERE lateness > 60000000) AS over_1m, count(*) FILTER (WHERE lateness > 3600000000) AS over_1h,
       count(*) FILTER (WHERE lateness > 86400000000) AS over_1d, coalesce(max(lateness), 0)::BIGINT AS max_lateness_micros
FROM (SELECT greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0), 0) AS lateness
      FROM (SELECT DISTINCT seq, ts FROM token_requests))
UNION ALL
SELECT 'api_requests' AS log_name, count(*) AS requests, count(*) FILTER (WHERE lateness > 0) AS late_requests,
       count(*) FILTER (WHERE lateness > 60000000) AS over_1m, count(*) FILTER (WHERE lateness > 3600000000) AS over_1h,
       count(*) FILTER (WHERE lateness > 86400000000) AS over_1d, coalesce(max(lateness), 0)::BIGINT AS max_lateness_micros
FROM (SELECT greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0), 0) AS lateness
      FROM (SELECT DISTINCT seq, ts FROM api_requests))
