SELECT file_year, row_number() OVER (PARTITION BY file_year ORDER BY count(*) DESC, condition_name)::INT AS place,
       condition_name, count(*) AS n
FROM (SELECT file_year, unnest(string_split(conditions, ',')) AS condition_name FROM trials)
WHERE condition_name <> ''
GROUP BY file_year, condition_name
QUALIFY place <= 5
