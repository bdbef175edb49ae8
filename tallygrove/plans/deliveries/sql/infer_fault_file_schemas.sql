WITH headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header, string_split(header, ',') AS titles
    FROM fault_lines
    GROUP BY file_name
), declared AS (
    SELECT file_name, header, generate_subscripts(titles, 1) AS place, unnest(titles) AS column_name FROM headers
), cells AS (
    SELECT file_name, place, column_name,
           CASE WHEN line_text <> header AND trim(line_text, ' ') <> ''
                THEN nullif(string_split(line_text, ',')[place], '') END AS cell
    FROM declared JOIN fault_lines USING (file_name)
)
SELECT file_name, (place - 1)::INT AS field_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS INT)) THEN 'int'
           WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'bigint'
           WHEN count_if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'double'
           ELSE 'string'
       END AS data_type,
       count(cell) AS n_values
FROM cells
GROUP BY file_name, place, column_name
