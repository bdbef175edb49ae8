WITH cells AS (
    SELECT study_type, unnest((SELECT list(DISTINCT file_year) FROM trials)) AS file_year
    FROM (SELECT DISTINCT study_type FROM trials)
)
SELECT cells.study_type, cells.file_year, dense_rank() OVER (ORDER BY cells.file_year)::INT AS column_no, n
FROM cells
LEFT JOIN (SELECT study_type, file_year, count(*) AS n FROM trials GROUP BY ALL) counted
    ON counted.study_type IS NOT DISTINCT FROM cells.study_type AND counted.file_year = cells.file_year
