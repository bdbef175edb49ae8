WITH counted AS (
    SELECT condition_name, file_year, count(*) AS n
    FROM (SELECT file_year, unnest(string_split(conditions, ',')) AS condition_name FROM trials)
    WHERE condition_name <> ''
    GROUP BY ALL
), leaders AS (
    SELECT condition_name, row_number() OVER (ORDER BY n DESC, condition_name NULLS LAST)::INT AS place
    FROM counted
    WHERE file_year = (SELECT max(file_year) FROM trials)
    QUALIFY place <= 5
), cells AS (
    SELECT leaders.*, file_year, n
    FROM leaders JOIN counted ON counted.condition_name IS NOT DISTINCT FROM leaders.condition_name
    UNION ALL BY NAME
    SELECT DISTINCT file_year FROM trials
)
SELECT * EXCLUDE (place), place
FROM (PIVOT cells ON 'year_' || file_year USING max(n) GROUP BY condition_name, place)
WHERE place IS NOT NULL
ORDER BY place
