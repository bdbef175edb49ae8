WITH cells AS (
    SELECT month(try_strptime(completion, '%b %Y')) AS month_no, file_year, count(*) AS n
    FROM trials
    WHERE status = 'Completed' AND regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND completion[5:] = file_year
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT file_year FROM trials
    UNION ALL BY NAME
    SELECT unnest(range(1, 13)) AS month_no
)
SELECT month_no::INT AS month_no, strftime(make_date(2000, month_no, 1), '%b') AS month_name, * EXCLUDE (month_no)
FROM (PIVOT cells ON 'year_' || file_year USING max(n) GROUP BY month_no)
WHERE month_no IS NOT NULL
ORDER BY month_no
