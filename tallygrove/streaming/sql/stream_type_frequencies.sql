SELECT file_year, study_type, count(*) AS n
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM trials)
GROUP BY file_year, study_type
