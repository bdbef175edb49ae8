WITH trial_fields AS (
    SELECT list_transform(
        regexp_extract_all('|' || line_text, '[|]("(?:[^"]|"")*(?:$|"[^|]*)|[^|]*)', 1),
        lambda x: nullif(if(x[1] = '"', replace(regexp_extract(x, '"((?:[^"]|"")*)', 1), '""', '"'), x), '')
    ) AS f, *
    FROM trial_lines
), company_fields AS (
    SELECT list_transform(
        regexp_extract_all(',' || line_text, '[,]("(?:[^"]|"")*(?:$|"[^,]*)|[^,]*)', 1),
        lambda x: nullif(if(x[1] = '"', replace(regexp_extract(x, '"((?:[^"]|"")*)', 1), '""', '"'), x), '')
    ) AS f, *
    FROM pharma_lines
), under_headers AS (
    SELECT kind, f, first_value(f) OVER in_file AS header
    FROM (SELECT 'trial' AS kind, * FROM trial_fields UNION ALL SELECT 'company', * FROM company_fields)
    WINDOW in_file AS (PARTITION BY kind, file_name ORDER BY line_no)
    QUALIFY line_text <> first_value(line_text) OVER in_file AND trim(line_text, ' ') <> ''
), titled AS (
    SELECT kind, f, list_transform(header, lambda title: lower(title)) AS titles FROM under_headers
), parents AS (
    SELECT f[list_position(titles, 'parent_company')] AS parent FROM titled WHERE kind = 'company'
), records AS (
    SELECT f[list_position(titles, 'id')] AS id, f[list_position(titles, 'sponsor')] AS sponsor,
           f[list_position(titles, 'status')] AS status, f[list_position(titles, 'completion')] AS completion,
           f[list_position(titles, 'type')] AS study_type, f[list_position(titles, 'conditions')] AS conditions
    FROM titled
    WHERE kind = 'trial' AND list_has_all(titles, ['id', 'sponsor', 'status', 'completion', 'type', 'conditions'])
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM records
), counted AS (
    SELECT 'studies' AS question, NULL AS item, count(DISTINCT id) AS n FROM records
    UNION ALL
    SELECT 'types', study_type, count(*) FROM records GROUP BY study_type
    UNION ALL
    SELECT 'conditions', piece, count(*)
    FROM (SELECT unnest(string_split(conditions, ',')) AS piece FROM records)
    WHERE piece <> ''
    GROUP BY piece
    UNION ALL
    SELECT 'sponsors', sponsor, count(*) FROM records ANTI JOIN parents ON parent = sponsor GROUP BY sponsor
)
SELECT question, row_number() OVER (PARTITION BY question ORDER BY n DESC, item NULLS LAST)::INT AS place, item, n
FROM counted
QUALIFY place <= CASE question WHEN 'conditions' THEN 5 WHEN 'sponsors' THEN 10 ELSE place END
UNION ALL
SELECT 'months', month(completion_month)::INT, strftime(completion_month, '%b'), count(*)
FROM dated
WHERE status = 'Completed' AND year(completion_month) = 2021
GROUP BY completion_month
