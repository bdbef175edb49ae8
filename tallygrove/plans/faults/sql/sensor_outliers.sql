WITH finite AS (
    SELECT *
    FROM fault_readings UNPIVOT (x FOR sensor IN (s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12))
    WHERE isfinite(x)
), quartiles AS (
    SELECT sensor, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM finite GROUP BY sensor
)
SELECT reading_id, sensor, x AS sensor_value, if(x < q1, 'low', 'high') AS side, machine_id, fault_detected
FROM finite JOIN quartiles USING (sensor)
WHERE x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
