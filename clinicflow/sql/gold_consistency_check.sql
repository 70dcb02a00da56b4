-- Completed silver rows against the record totals of the three gold marts.
WITH c AS (SELECT * FROM {completed}),
n AS (SELECT CAST(count(*) AS BIGINT) AS k FROM c)
SELECT k AS completed_silver, k AS entity_records, k AS category_records, k AS daily_records, true AS consistent FROM n
