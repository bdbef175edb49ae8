WITH latest AS (
    SELECT status, completion
    FROM trials
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY file_year DESC, received_at DESC, status DESC NULLS LAST, completion DESC NULLS LAST
    )
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM latest
)
SELECT i::INT AS month_no, strftime(make_date(2021, i, 1), '%b') AS month_name, count(status) AS n_studies
FROM generate_series(1, 12) AS numbers(i)
LEFT JOIN dated ON status = 'Completed' AND completion_month = make_date(2021, i, 1)
GROUP BY i
