WITH records AS (
    SELECT list_transform(
        regexp_extract_all('|' || line_text, '[|]("(?:[^"]|"")*(?:$|"[^|]*)|[^|]*)', 1),
        lambda x: nullif(if(x[1] = '"', replace(regexp_extract(x, '"((?:[^"]|"")*)', 1), '""', '"'), x), '')
    ) AS f
    FROM trial_lines
    QUALIFY line_text <> first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no)
        AND trim(line_text, ' ') <> ''
)
SELECT f[1] AS id, f[2] AS sponsor, f[3] AS status, f[4] AS started, f[5] AS completion, f[6] AS study_type,
       f[7] AS enrollment, f[8] AS conditions, '2021' AS file_year
FROM records
