WITH counted AS (
    SELECT sponsor, file_year, count(*) AS n FROM trials ANTI JOIN pharma ON parent_company = sponsor GROUP BY ALL
), leaders AS (
    SELECT sponsor, row_number() OVER (ORDER BY n DESC, sponsor NULLS LAST)::INT AS place
    FROM counted
    WHERE file_year = (SELECT max(file_year) FROM trials)
    QUALIFY place <= 10
), cells AS (
    SELECT leaders.*, file_year, n
    FROM leaders JOIN counted ON counted.sponsor IS NOT DISTINCT FROM leaders.sponsor
    UNION ALL BY NAME
    SELECT DISTINCT file_year FROM trials
)
SELECT * EXCLUDE (place), place
FROM (PIVOT cells ON 'year_' || file_year USING max(n) GROUP BY sponsor, place)
WHERE place IS NOT NULL
ORDER BY place
