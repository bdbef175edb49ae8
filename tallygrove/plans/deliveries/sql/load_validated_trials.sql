WITH parsed AS (
    SELECT *, list_transform(
        regexp_extract_all('|' || line_text, '[|]("(?:[^"]|"")*(?:$|"[^|]*)|[^|]*)', 1),
        lambda x: nullif(if(x[1] = '"', replace(regexp_extract(x, '"((?:[^"]|"")*)', 1), '""', '"'), x), '')
    ) AS f, f[5] AS completion
    FROM trial_lines
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM parsed
)
SELECT line_id, file_name,
       CASE WHEN line_text = first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no) THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN NOT regexp_full_match('|' || line_text, '([|]("([^"]|"")*"|[^"|][^|]*)?)*') THEN 'bad_quoting'
            WHEN len(f) <> 8 THEN 'wrong_field_count'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN completion IS NOT NULL AND completion_month IS NULL THEN 'bad_completion'
            ELSE 'accepted'
       END AS outcome
FROM dated
