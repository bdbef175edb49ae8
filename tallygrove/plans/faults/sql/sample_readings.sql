SELECT reading_id, machine_id, read_at, fault_detected
FROM fault_readings
WHERE ('0x' || md5('101:' || reading_id)[:8])::BIGINT / 4294967296 < 0.2
