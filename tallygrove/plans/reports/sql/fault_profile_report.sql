WITH records AS (
    SELECT string_split(line_text, ',') AS f
    FROM fault_lines
    QUALIFY line_text <> first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no)
        AND trim(line_text, ' ') <> ''
), cells AS (
    SELECT generate_subscripts(f, 1) AS place,
           try_cast(regexp_extract(unnest(f), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS x
    FROM records
)
SELECT if(place = 13, 'fault_detected', printf('s%02d', place)) AS column_name,
       (SELECT count(*) FROM records) AS n_rows, (SELECT count(*) FROM records) - count(x) AS n_missing,
       avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM generate_series(1, 13) AS places(place) LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (place)
GROUP BY place
