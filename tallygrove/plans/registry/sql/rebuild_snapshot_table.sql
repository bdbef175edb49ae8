WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM trials
)
SELECT file_year, status, count(*) AS n_rows, count(completion_month) AS n_dated,
       min(completion_month) AS first_month, max(completion_month) AS last_month
FROM dated
GROUP BY file_year, status
