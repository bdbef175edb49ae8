WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM trials
)
SELECT file_year, month(completion_month)::INT AS month_no, strftime(completion_month, '%b') AS month_name,
       count(*) AS n
FROM dated
WHERE status = 'Completed' AND completion_month IS NOT NULL AND completion[5:] = file_year
GROUP BY ALL
ORDER BY file_year, month_no
