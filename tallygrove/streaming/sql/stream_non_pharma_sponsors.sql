SELECT file_year, sponsor, count(*) AS n
FROM trials
WHERE NOT EXISTS (SELECT 1 FROM pharma WHERE parent_company = sponsor)
GROUP BY file_year, sponsor
