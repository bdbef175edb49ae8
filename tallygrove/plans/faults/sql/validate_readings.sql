WITH judged AS (
    SELECT reading_id, sensor, isfinite(x) IS NOT TRUE AS bad, (fault_detected IN (0, 1)) IS NOT TRUE AS bad_label
    FROM fault_readings
        UNPIVOT INCLUDE NULLS (x FOR sensor IN (s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12))
)
SELECT reading_id, count_if(bad)::INT AS n_bad_sensors,
       string_agg(sensor, ',' ORDER BY sensor) FILTER (bad) AS bad_sensors, bad_label
FROM judged
GROUP BY reading_id, bad_label
HAVING bad_label OR bool_or(bad)
