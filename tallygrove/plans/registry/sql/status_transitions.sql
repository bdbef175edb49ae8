WITH listed AS (
    SELECT id, file_year, status
    FROM trials
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id, file_year ORDER BY received_at DESC, status DESC NULLS LAST)
), steps AS (
    SELECT lag(file_year) OVER history AS from_year, file_year AS to_year,
           lag(status) OVER history AS from_status, status AS to_status
    FROM listed
    WINDOW history AS (PARTITION BY id ORDER BY file_year)
)
SELECT from_year, to_year, from_status, to_status, count(*) AS n_studies
FROM steps
WHERE from_year IS NOT NULL
GROUP BY ALL
