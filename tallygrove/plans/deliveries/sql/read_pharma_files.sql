WITH records AS (
    SELECT list_transform(
        regexp_extract_all(',' || line_text, '[,]("(?:[^"]|"")*(?:$|"[^,]*)|[^,]*)', 1),
        lambda x: nullif(if(x[1] = '"', replace(regexp_extract(x, '"((?:[^"]|"")*)', 1), '""', '"'), x), '')
    ) AS f
    FROM pharma_lines
    QUALIFY line_text <> first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no)
        AND trim(line_text, ' ') <> ''
)
SELECT f[1] AS company, f[2] AS parent_company, try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INT) AS listed_year,
       f[4] AS remark
FROM records
