WITH points AS (
    SELECT s01 AS threshold, sum(count_if(fault_detected = 1)) OVER downward::BIGINT AS true_positives,
           sum(count_if(fault_detected = 0)) OVER downward::BIGINT AS false_positives
    FROM fault_readings
    WHERE isfinite(s01) AND fault_detected IN (0, 1)
    GROUP BY s01
    WINDOW downward AS (ORDER BY s01 DESC)
    UNION ALL
    SELECT NULL, 0, 0
)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
FROM points
