-- Per department: doctors, completed appointments, stays, patients and invoices, with changes applied.
WITH silver AS (
  SELECT s.appointment_id, s.patient_id, s.department, c.status, c.bill_amount
  FROM {silver} s JOIN {changed} c USING (appointment_id)
),
words AS (
  SELECT department AS raw,
         array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department
  FROM (SELECT department FROM doctors UNION SELECT department FROM admissions)
),
d AS (SELECT w.department, is_active FROM doctors x LEFT JOIN words w ON w.raw = x.department),
a AS (SELECT w.department, admission_id, patient_id FROM admissions x LEFT JOIN words w ON w.raw = x.department),
i AS (
  SELECT CASE WHEN s.appointment_id IS NOT NULL THEN s.department ELSE a.department END AS department
  FROM invoices x LEFT JOIN silver s USING (appointment_id) LEFT JOIN a ON a.admission_id = x.admission_id
  WHERE lower(trim(x.status, ' ')) <> 'void'
),
departments AS (
  SELECT department FROM silver UNION SELECT department FROM d UNION SELECT department FROM a UNION SELECT NULL
)
SELECT g.department,
  (SELECT count(*) FROM d WHERE d.department IS NOT DISTINCT FROM g.department AND is_active) AS active_doctors,
  (SELECT count(*) FROM silver s WHERE s.department IS NOT DISTINCT FROM g.department AND status = 'completed') AS completed,
  (SELECT coalesce(round(sum(bill_amount::DECIMAL(28,10)), 2), 0)::DOUBLE FROM silver s
    WHERE s.department IS NOT DISTINCT FROM g.department AND status = 'completed') AS revenue,
  (SELECT count(*) FROM a WHERE a.department IS NOT DISTINCT FROM g.department) AS admissions,
  (SELECT count(DISTINCT patient_id) FROM (
     SELECT department, patient_id FROM silver WHERE status = 'completed' UNION ALL SELECT department, patient_id FROM a
   ) p WHERE p.department IS NOT DISTINCT FROM g.department) AS patients,
  (SELECT count(*) FROM i WHERE i.department IS NOT DISTINCT FROM g.department) AS invoices
FROM departments g
