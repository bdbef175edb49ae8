WITH cells AS (
    SELECT *, 1 AS one
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fault_readings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
           AS data_type,
       count(one) AS n_rows, count(one) - count(cell) AS n_null, count(*) FILTER (cell LIKE '%nan') AS n_nan,
       n_null + n_nan AS n_missing
FROM (DESCRIBE fault_readings) LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
