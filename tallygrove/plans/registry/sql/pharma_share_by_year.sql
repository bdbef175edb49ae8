WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM trials
)
SELECT file_year, year(completion_month)::INT AS completion_year, count(*) AS n, count(parent_company) AS n_pharma,
       count(parent_company) / count(*) AS pharma_share
FROM dated LEFT JOIN (SELECT DISTINCT parent_company FROM pharma) ON parent_company = sponsor
WHERE status = 'Completed' AND completion_month IS NOT NULL
GROUP BY ALL
