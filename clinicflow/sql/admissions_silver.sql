-- Cleaned admissions with open and impossible-stay flags and stay length in days.
SELECT admission_id, patient_id, doctor_id,
  array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department,
  ward, lower(trim(admission_type, ' ')) AS admission_type, admitted_at, discharged_at,
  discharged_at IS NULL AS is_open,
  coalesce(discharged_at < admitted_at, false) AS invalid_stay,
  CASE WHEN discharged_at >= admitted_at THEN CAST(epoch_us(discharged_at) - epoch_us(admitted_at) AS DOUBLE) / 86400000000 END AS stay_days
FROM admissions
