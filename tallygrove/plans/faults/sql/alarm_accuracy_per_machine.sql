SELECT machine_id, count(*) AS n,
       count(*) FILTER (s01 >= 0.5 AND fault_detected = 1) AS true_positives,
       count(*) FILTER (s01 >= 0.5 AND fault_detected = 0) AS false_positives,
       count(*) FILTER (s01 < 0.5 AND fault_detected = 0) AS true_negatives,
       count(*) FILTER (s01 < 0.5 AND fault_detected = 1) AS false_negatives,
       (true_positives + true_negatives) / n AS accuracy
FROM fault_readings
WHERE isfinite(s01) AND fault_detected IN (0, 1)
GROUP BY machine_id
