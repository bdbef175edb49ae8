-- The Mann-Whitney form: the positives' mean rank, with tied values sharing theirs.
WITH finite AS (
    SELECT *
    FROM fault_readings UNPIVOT (x FOR sensor IN (s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12))
    WHERE isfinite(x)
), ranked AS (
    SELECT sensor, fault_detected, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM finite
    WHERE fault_detected IN (0, 1)
    WINDOW upward AS (PARTITION BY sensor ORDER BY x)
)
SELECT sensor, count(*) FILTER (fault_detected = 1) AS n_positive, count(*) FILTER (fault_detected = 0) AS n_negative,
       (avg(mid_rank) FILTER (fault_detected = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM (SELECT printf('s%02d', i) AS sensor FROM generate_series(1, 12) AS numbers(i)) LEFT JOIN ranked USING (sensor)
GROUP BY sensor
