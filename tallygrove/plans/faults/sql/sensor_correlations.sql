WITH measured AS (
    SELECT column_no, if(column_no = 13, 'fault_detected', printf('s%02d', column_no)) AS column_name
    FROM range(1, 14) AS numbers(column_no)
), packed AS (
    SELECT reading_id, [s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, fault_detected] AS xs
    FROM fault_readings
    WHERE fault_detected IN (0, 1)
), cells AS (
    SELECT reading_id, generate_subscripts(xs, 1) AS column_no, unnest(xs) AS x
    FROM packed
    WHERE len(list_filter(xs, lambda value: isfinite(value))) = 13
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_no ORDER BY x) + (count(*) OVER (PARTITION BY column_no, x) - 1) / 2 AS r
    FROM cells
), correlated AS (
    SELECT a.column_no AS a_no, b.column_no AS b_no, corr(a.x, b.x) AS pearson, corr(a.r, b.r) AS spearman
    FROM ranked AS a JOIN ranked AS b ON a.reading_id = b.reading_id AND a.column_no < b.column_no
    GROUP BY a_no, b_no
    HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
       (SELECT count(*) FROM cells WHERE column_no = 1) AS n, pearson, spearman
FROM measured AS a
JOIN measured AS b ON a.column_no < b.column_no
LEFT JOIN correlated ON a_no = a.column_no AND b_no = b.column_no
