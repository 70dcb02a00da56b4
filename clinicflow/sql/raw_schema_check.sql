-- Required raw columns: present, Spark type name, and whether the type is acceptable.
WITH required(column_name, families) AS (
  VALUES ('appointment_id', 'string,integer'), ('doctor_id', 'string,integer'), ('department', 'string'),
         ('city', 'string'), ('status', 'string'), ('gender', 'string'), ('age', 'string,numeric'),
         ('wait_time_mins', 'string,numeric'), ('bill_amount', 'string,numeric'), ('rating', 'string,numeric'),
         ('tip_amount', 'string,numeric'), ('visit_date', 'string,date,timestamp'), ('_ingest_seq', 'integer')
), cols AS (
  SELECT column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
              WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS input_type,
         CASE WHEN data_type = 'VARCHAR' THEN 'string'
              WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT') THEN 'integer,numeric'
              WHEN data_type IN ('DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
              WHEN data_type = 'DATE' THEN 'date'
              WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE '' END AS kinds
  FROM information_schema.columns WHERE table_name = 'raw_appointments'
)
SELECT r.column_name, c.column_name IS NOT NULL AS present, c.input_type,
       c.column_name IS NOT NULL
         AND len(list_intersect(string_split(r.families, ','), string_split(c.kinds, ','))) > 0 AS acceptable
FROM required r LEFT JOIN cols c USING (column_name)
