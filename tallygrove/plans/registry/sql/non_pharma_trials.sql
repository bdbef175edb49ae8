SELECT id, sponsor, status, file_year
FROM trials
WHERE NOT EXISTS (SELECT 1 FROM pharma WHERE parent_company = sponsor)
