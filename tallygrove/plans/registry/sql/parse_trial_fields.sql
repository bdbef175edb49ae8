WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM trials
)
SELECT id, completion, '01' || completion AS day_text, completion_month,
       year(completion_month)::INT AS completion_year, strftime(completion_month, '%b') AS month_name,
       try_cast(regexp_extract(file_year, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS snapshot_year,
       try_cast(regexp_extract(enrollment, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS enrolled
FROM dated
