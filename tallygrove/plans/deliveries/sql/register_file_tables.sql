WITH parsed AS (
    SELECT 'trial_files' AS table_name, *, list_transform(
        regexp_extract_all('|' || line_text, '[|]("(?:[^"]|"")*(?:$|"[^|]*)|[^|]*)', 1),
        lambda x: nullif(if(x[1] = '"', replace(regexp_extract(x, '"((?:[^"]|"")*)', 1), '""', '"'), x), '')
    ) AS f
    FROM trial_lines
    UNION ALL
    SELECT 'pharma_files', *, list_transform(
        regexp_extract_all(',' || line_text, '[,]("(?:[^"]|"")*(?:$|"[^,]*)|[^,]*)', 1),
        lambda x: nullif(if(x[1] = '"', replace(regexp_extract(x, '"((?:[^"]|"")*)', 1), '""', '"'), x), '')
    ) AS f
    FROM pharma_lines
), marked AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY table_name, file_name) AND trim(line_text, ' ') <> '' AS is_row
    FROM parsed
), declared AS (
    SELECT table_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS default_name
    FROM (VALUES
        ('trial_files', ['id', 'sponsor', 'status', 'started', 'completion', 'study_type', 'enrollment', 'conditions']),
        ('pharma_files', ['company', 'parent_company', 'listed_year', 'remark'])
    ) AS layouts(table_name, fields)
)
SELECT table_name, (place - 1)::INT AS field_no,
       coalesce(first(f[place] ORDER BY file_name, line_no), default_name) AS column_name,
       'string' AS data_type, count(*) FILTER (is_row) AS n_rows, count(f[place]) FILTER (is_row) AS n_non_null
FROM declared LEFT JOIN marked USING (table_name)
GROUP BY table_name, place, default_name
