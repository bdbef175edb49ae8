SELECT file_year, count(*) AS n_rows, count(id) AS n_ids, count(DISTINCT id) AS n_studies
FROM trials
GROUP BY file_year
ORDER BY file_year
