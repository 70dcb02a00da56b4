"""SQL over the stored bronze, silver and gold tables.

Analysts query the layer tables by their catalog names. The department scorecard below
ties the three layers together: raw volume per department in bronze, cleaned and
completed appointments and revenue in silver, and the department's highest-earning
doctor with that doctor's rank on the gold leaderboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEPARTMENT_SCORECARD_SQL = """
WITH bronze AS (
  SELECT initcap(trim(department)) AS department, count(*) AS bronze_rows
  FROM {bronze} GROUP BY 1
),
silver AS (
  SELECT department,
         count(*) AS silver_rows,
         count_if(status = 'completed') AS completed,
         round(try_sum(CASE WHEN status = 'completed' THEN try_cast(bill_amount AS DECIMAL(38,10)) END), 2) AS revenue
  FROM {silver} GROUP BY department
),
dept_doctor AS (
  SELECT department, doctor_id, try_sum(try_cast(bill_amount AS DECIMAL(38,10))) AS rev
  FROM {silver} WHERE status = 'completed' GROUP BY department, doctor_id
),
leader AS (
  SELECT department, max_by(doctor_id, named_struct('rev', rev, 'neg_id', -doctor_id)) AS top_doctor
  FROM dept_doctor GROUP BY department
)
SELECT s.department,
       b.bronze_rows,
       s.silver_rows,
       s.completed,
       CAST(s.revenue AS DOUBLE) AS revenue,
       CAST(round(try_divide(s.revenue * 100, sum(s.revenue) OVER ()), 2) AS DOUBLE) AS revenue_share_pct,
       l.top_doctor,
       k.rank AS top_doctor_rank
FROM silver s
LEFT JOIN bronze b ON b.department <=> s.department
LEFT JOIN leader l ON l.department <=> s.department
LEFT JOIN {entity} k ON k.doctor_id = l.top_doctor
"""


def department_scorecard(spark: SparkSession, bronze: str, silver: str, entity: str) -> DataFrame:
    """Run the scorecard over catalog tables named ``bronze``, ``silver`` and ``entity``."""
    return spark.sql(DEPARTMENT_SCORECARD_SQL.format(bronze=bronze, silver=silver, entity=entity))
