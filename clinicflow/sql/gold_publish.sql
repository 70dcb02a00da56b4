-- Rows and record totals of the three published gold tables.
WITH c AS (SELECT * FROM {completed})
SELECT 'entity_kpis' AS table_name, CAST(count(DISTINCT doctor_id) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records FROM c
UNION ALL
SELECT 'category_kpis', CAST(count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END) AS BIGINT), CAST(count(*) AS BIGINT) FROM c
UNION ALL
SELECT 'daily_trends', CAST(count(DISTINCT event_date) + max(CASE WHEN event_date IS NULL THEN 1 ELSE 0 END) AS BIGINT), CAST(count(*) AS BIGINT) FROM c
