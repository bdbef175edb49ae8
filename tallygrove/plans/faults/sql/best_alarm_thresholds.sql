WITH finite AS (
    SELECT *
    FROM fault_readings UNPIVOT (x FOR sensor IN (s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12))
    WHERE isfinite(x)
), candidates AS (
    SELECT sensor, x AS threshold, count(*) OVER whole AS n,
           count(*) FILTER (fault_detected = 1) OVER downward
               + count(*) FILTER (fault_detected = 0) OVER whole
               - count(*) FILTER (fault_detected = 0) OVER downward AS n_correct
    FROM finite
    WHERE fault_detected IN (0, 1)
    WINDOW whole AS (PARTITION BY sensor), downward AS (PARTITION BY sensor ORDER BY x DESC)
)
SELECT *, n_correct / n AS accuracy
FROM candidates
QUALIFY 1 = row_number() OVER (PARTITION BY sensor ORDER BY n_correct DESC, threshold DESC)
