WITH finite AS (
    SELECT column_name, x
    FROM (SELECT COLUMNS('^s[0-9]+$|fault_detected')::DOUBLE FROM fault_readings)
        UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(x)
), listed AS (
    SELECT if(i = 13, 'fault_detected', printf('s%02d', i)) AS column_name FROM generate_series(1, 13) AS numbers(i)
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM listed LEFT JOIN finite USING (column_name)
GROUP BY column_name
