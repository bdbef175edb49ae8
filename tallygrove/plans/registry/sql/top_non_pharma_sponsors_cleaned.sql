WITH companies AS (
    SELECT lower(trim(regexp_replace(replace(listed, '"', ''), ' +', ' ', 'g'), ' ')) AS sponsor
    FROM (SELECT unnest([company, parent_company]) AS listed FROM pharma)
), cleaned AS (
    SELECT file_year, lower(trim(regexp_replace(replace(sponsor, '"', ''), ' +', ' ', 'g'), ' ')) AS sponsor
    FROM trials
)
SELECT file_year, row_number() OVER (PARTITION BY file_year ORDER BY count(*) DESC, sponsor)::INT AS place,
       sponsor, count(*) AS n
FROM cleaned ANTI JOIN companies USING (sponsor)
WHERE sponsor <> ''
GROUP BY file_year, sponsor
QUALIFY place <= 10
