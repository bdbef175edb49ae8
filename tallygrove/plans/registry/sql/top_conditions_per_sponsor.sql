WITH entries AS (
    SELECT id, sponsor, unnest(string_split(conditions, ',')) AS condition_name
    FROM trials
    WHERE id IS NOT NULL AND sponsor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pharma WHERE parent_company = sponsor)
)
SELECT sponsor, row_number() OVER (PARTITION BY sponsor ORDER BY count(DISTINCT id) DESC, condition_name)::INT AS place,
       condition_name, count(DISTINCT id) AS n_studies
FROM entries
WHERE condition_name <> ''
GROUP BY sponsor, condition_name
QUALIFY place <= 5
