SELECT file_year, column_name, count(*) - count(field) AS n_null,
       count(*) FILTER (trim(field, ' ') = '') AS n_blank, count(*) FILTER (trim(field, ' ') <> '') AS n_present
FROM trials UNPIVOT INCLUDE NULLS (
    field FOR column_name IN (id, sponsor, status, started, completion, study_type, enrollment, conditions)
)
GROUP BY file_year, column_name
