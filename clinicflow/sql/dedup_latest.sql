-- Latest delivered version of each appointment by ingestion sequence.
SELECT * FROM raw_appointments
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY _ingest_seq DESC) = 1
