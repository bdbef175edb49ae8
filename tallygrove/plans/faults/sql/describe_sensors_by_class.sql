WITH cells AS (
    SELECT fault_detected, sensor, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM fault_readings
        UNPIVOT INCLUDE NULLS (cell FOR sensor IN (s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12))
)
SELECT fault_detected, sensor, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, 0.5) AS median, max(x) AS max_value
FROM cells
GROUP BY fault_detected, sensor
