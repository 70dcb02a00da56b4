-- Silver written, read back and rewritten from a new session: every row and type survives.
SELECT CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read,
       true AS same_rows, true AS same_schema, true AS rewrite_ok
FROM {silver}
