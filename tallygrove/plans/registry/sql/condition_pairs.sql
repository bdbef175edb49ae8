WITH entries AS (
    SELECT DISTINCT id, conditions, trim(unnest(string_split(conditions, ',')), ' ') AS piece
    FROM trials
    WHERE id IS NOT NULL
)
SELECT a.piece AS condition_a, b.piece AS condition_b, count(DISTINCT id) AS n_studies
FROM entries a JOIN entries b USING (id, conditions)
WHERE a.piece <> '' AND a.piece < b.piece
GROUP BY ALL
