SELECT reading_id, CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.9997 THEN 'test' ELSE 'predict' END AS split_name,
       count(*) OVER (PARTITION BY split_name) AS split_size
FROM (SELECT reading_id, ('0x' || md5('101:' || reading_id)[:8])::BIGINT / 4294967296 AS u FROM fault_readings)
