WITH drawn AS (
    SELECT * FROM fault_readings WHERE ('0x' || md5('101:' || reading_id)[:8])::BIGINT / 4294967296 < 0.2
), finite AS (
    SELECT column_name, x
    FROM (SELECT COLUMNS('^s[0-9]+$|fault_detected')::DOUBLE FROM drawn)
        UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(x)
), ranges AS (
    SELECT column_name, count(*) AS n_values, min(x) AS lo, max(x) AS hi FROM finite GROUP BY column_name
), counted AS (
    SELECT column_name, if(hi > lo, least(floor((x - lo) / (hi - lo) * 10), 9), 0)::INT AS bin_no, count(*) AS found
    FROM finite JOIN ranges USING (column_name)
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(if(hi > lo, 10, 1)))::INT AS bin_no FROM ranges
)
SELECT column_name, bin_no, lo + (hi - lo) * bin_no / 10 AS low_edge, coalesce(found, 0) AS n
FROM bins LEFT JOIN counted USING (column_name, bin_no)
