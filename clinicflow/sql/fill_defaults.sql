-- Missing or NaN ratings become 4.0 and tips 0.0.
WITH t AS (
  SELECT _ingest_seq, tip_amount,
    CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating, ' ') AS DOUBLE)
         WHEN trim(rating, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS rating
  FROM raw_appointments
)
SELECT _ingest_seq,
       CASE WHEN rating IS NULL OR isnan(rating) THEN 4.0 ELSE rating END AS rating,
       CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0.0 ELSE tip_amount END AS tip_amount
FROM t
