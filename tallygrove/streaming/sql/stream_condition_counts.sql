SELECT file_year, condition_name, count(*) AS n, max(received_at) AS last_received
FROM (SELECT file_year, received_at, unnest(string_split(conditions, ',')) AS condition_name FROM trials)
WHERE condition_name <> ''
GROUP BY file_year, condition_name
