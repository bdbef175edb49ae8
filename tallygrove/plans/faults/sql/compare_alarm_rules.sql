WITH ranked AS (
    SELECT scorer, fault_detected, x, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM (SELECT * FROM fault_readings WHERE isfinite(s01) AND isfinite(s02) AND fault_detected IN (0, 1))
        UNPIVOT (x FOR scorer IN (s01, s02))
    WINDOW upward AS (PARTITION BY scorer ORDER BY x)
), measured AS (
    SELECT scorer, count(x) AS n,
           (avg(mid_rank) FILTER (fault_detected = 1) - (count(*) FILTER (fault_detected = 1) + 1) / 2)
               / nullif(count(*) FILTER (fault_detected = 0), 0) AS auc,
           avg(((x >= threshold) = (fault_detected = 1))::INT) AS accuracy
    FROM (VALUES ('s01', 0.5::DOUBLE), ('s02', 0.4::DOUBLE)) AS alarms(scorer, threshold)
    LEFT JOIN ranked USING (scorer)
    GROUP BY scorer
)
SELECT *, 1 = row_number() OVER (ORDER BY auc DESC NULLS LAST, accuracy DESC NULLS LAST, scorer) AS is_best
FROM measured
