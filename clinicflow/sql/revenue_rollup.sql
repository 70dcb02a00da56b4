-- Completed revenue by department and treatment, department subtotals and grand total.
WITH t AS (
  SELECT department,
         array_to_string(list_transform(string_split(lower(trim(treatment, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS treatment,
         bill_amount
  FROM {completed}
)
SELECT CASE grouping(department, treatment) WHEN 0 THEN 'detail' WHEN 1 THEN 'department' ELSE 'total' END AS level,
       department, treatment, CAST(count(*) AS BIGINT) AS records,
       CAST(round(sum(CAST(bill_amount AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue
FROM t GROUP BY ROLLUP (department, treatment)
