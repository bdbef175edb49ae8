WITH packed AS (
    SELECT reading_id, fault_detected, [s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12] AS sensors
    FROM fault_readings
), scaled AS (
    SELECT *, sqrt(list_sum(list_transform(sensors, lambda x: x * x))) AS norm,
           list_transform(sensors, lambda x: if(norm = 0, 0, x / norm)) AS v
    FROM packed
    WHERE len(list_filter(sensors, lambda x: isfinite(x))) = 12
)
SELECT reading_id, fault_detected::DOUBLE AS label, norm,
       v[1] AS v01, v[2] AS v02, v[3] AS v03, v[4] AS v04, v[5] AS v05, v[6] AS v06,
       v[7] AS v07, v[8] AS v08, v[9] AS v09, v[10] AS v10, v[11] AS v11, v[12] AS v12
FROM scaled
