WITH finite AS (
    SELECT column_name, x
    FROM (SELECT COLUMNS('^s[0-9]+$|fault_detected')::DOUBLE FROM fault_readings)
        UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(x)
), quartiles AS (
    SELECT column_name, count(*) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM finite
    GROUP BY column_name
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM finite JOIN quartiles USING (column_name)
)
SELECT column_name, n, q1, median, q3, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
