SELECT reading_id, row_number() OVER (ORDER BY md5('101:' || reading_id)[:8], reading_id) AS place, fault_detected
FROM fault_readings
