WITH records AS (
    SELECT string_split(line_text, ',') AS f, list_transform(
        f, lambda x: try_cast(regexp_extract(x, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$') AS DOUBLE)
    ) AS v
    FROM fault_lines
    QUALIFY line_text <> first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no)
        AND trim(line_text, ' ') <> ''
)
SELECT v[1] AS s01, v[2] AS s02, v[3] AS s03, v[4] AS s04, v[5] AS s05, v[6] AS s06,
       v[7] AS s07, v[8] AS s08, v[9] AS s09, v[10] AS s10, v[11] AS s11, v[12] AS s12,
       try_cast(regexp_extract(f[13], '^[+-]?[0-9]+$') AS INT) AS fault_detected
FROM records
