-- Keys delivered more than once: versions, exact copies, sequence range, status change.
SELECT appointment_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT _ingest_seq) AS BIGINT) AS versions,
       CAST(count(*) - count(DISTINCT _ingest_seq) AS BIGINT) AS exact_copies,
       min(_ingest_seq) AS first_seq, max(_ingest_seq) AS last_seq,
       count(DISTINCT lower(trim(status, ' '))) > 1 AS status_changed
FROM raw_appointments GROUP BY appointment_id HAVING count(*) > 1
