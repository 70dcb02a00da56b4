-- Exact wait statistics per department, departments without values included.
SELECT department,
       CAST(count(wait_time_mins) AS BIGINT) AS waits,
       min(wait_time_mins) AS min_wait, max(wait_time_mins) AS max_wait,
       CASE WHEN count(wait_time_mins) > 0 THEN
         CAST(sign(sum(wait_time_mins)) * ((2 * abs(sum(wait_time_mins)) * 100 + count(wait_time_mins)) // (2 * count(wait_time_mins))) AS DOUBLE) / 100
       END AS avg_wait,
       CAST(quantile_cont(wait_time_mins, 0.5) AS DOUBLE) AS median_wait
FROM {silver} GROUP BY department
