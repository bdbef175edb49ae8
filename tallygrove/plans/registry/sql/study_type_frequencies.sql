SELECT file_year, study_type, count(*) AS n,
       row_number() OVER (PARTITION BY file_year ORDER BY count(*) DESC, study_type NULLS LAST)::INT AS place
FROM trials
GROUP BY file_year, study_type
