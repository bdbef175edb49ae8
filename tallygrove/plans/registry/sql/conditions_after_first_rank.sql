SELECT row_number() OVER (ORDER BY count(*) DESC, condition_name)::INT AS place, condition_name, count(*) AS n
FROM (SELECT unnest(string_split(coalesce(conditions, ''), ',')) AS condition_name FROM trials)
GROUP BY condition_name
QUALIFY place BETWEEN 2 AND 6
