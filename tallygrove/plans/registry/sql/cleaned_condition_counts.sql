SELECT file_year, lower(trim(piece, ' ')) AS condition_name, count(*) AS n, count(DISTINCT id) AS n_studies
FROM (SELECT id, file_year, unnest(string_split(conditions, ',')) AS piece FROM trials)
WHERE trim(piece, ' ') <> ''
GROUP BY ALL
