WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM trials
), counted AS (
    SELECT file_year, completion_month AS month_start, count(*) AS n
    FROM dated
    WHERE status = 'Completed' AND completion_month IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT file_year, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counted
    GROUP BY file_year
)
SELECT file_year, month_start, coalesce(counted.n, 0) AS n,
       sum(counted.n) OVER (PARTITION BY file_year ORDER BY month_start)::BIGINT AS n_so_far
FROM calendar LEFT JOIN counted USING (file_year, month_start)
