SELECT *
FROM trials
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY file_year DESC, received_at DESC, sponsor DESC NULLS LAST, status DESC NULLS LAST,
             started DESC NULLS LAST, completion DESC NULLS LAST, study_type DESC NULLS LAST,
             enrollment DESC NULLS LAST, conditions DESC NULLS LAST
)
