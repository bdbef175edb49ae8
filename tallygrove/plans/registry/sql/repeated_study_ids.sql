SELECT file_year, id, count(*) AS n_rows,
       count(DISTINCT [sponsor, status, started, completion, study_type, enrollment, conditions]) AS n_versions
FROM trials
WHERE id IS NOT NULL
GROUP BY file_year, id
HAVING count(*) > 1
