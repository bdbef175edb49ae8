WITH finite AS (
    SELECT column_name, x
    FROM (SELECT COLUMNS('^s[0-9]+$|fault_detected')::DOUBLE FROM fault_readings)
        UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(x)
), grid AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi, unnest(range(if(max(x) > min(x), 101, 1)))::INT AS point_no,
           CASE WHEN max(x) > min(x) THEN stddev_samp(x) * pow(count(*), -0.2) END AS bandwidth
    FROM finite
    GROUP BY column_name
), curve AS (
    SELECT column_name, point_no, grid_value, bandwidth,
           avg(exp(-pow((grid_value - x) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM (SELECT *, lo + (hi - lo) * point_no / 100 AS grid_value FROM grid) JOIN finite USING (column_name)
    GROUP BY ALL
)
SELECT column_name, point_no, grid_value, bandwidth, if(height < 1e-12, 0, height) AS density
FROM curve
