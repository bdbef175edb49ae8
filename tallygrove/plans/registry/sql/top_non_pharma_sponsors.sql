SELECT file_year, row_number() OVER (PARTITION BY file_year ORDER BY count(*) DESC, sponsor NULLS LAST)::INT AS place,
       sponsor, count(*) AS n
FROM trials
WHERE NOT EXISTS (SELECT 1 FROM pharma WHERE parent_company = sponsor)
GROUP BY file_year, sponsor
QUALIFY place <= 10
