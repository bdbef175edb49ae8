SELECT fault_detected, count(*) AS n, count(*) / (SELECT count(*) FROM fault_readings) AS share
FROM fault_readings
GROUP BY fault_detected
