SELECT date_trunc('hour', read_at) AS hour_start, count(*) AS n,
       count(*) FILTER (
           len(list_filter([s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12], lambda x: NOT isnan(x))) < 12
       ) AS n_incomplete,
       count(*) FILTER (fault_detected IN (0, 1)) AS n_labelled, count(*) FILTER (fault_detected = 1) AS n_faults,
       n_faults / nullif(n_labelled, 0) AS fault_rate
FROM fault_readings
WHERE read_at IS NOT NULL
GROUP BY hour_start
