WITH counted AS (
    SELECT id, count(DISTINCT details) FILTER (file_year = '2020') AS n_before,
           count(DISTINCT details) FILTER (file_year = '2021') AS n_after, count(DISTINCT details) AS n_either
    FROM (SELECT *, [sponsor, status, started, completion, study_type, enrollment, conditions] AS details FROM trials)
    WHERE id IS NOT NULL AND file_year IN ('2020', '2021')
    GROUP BY id
)
SELECT id, CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       n_before, n_after
FROM counted
WHERE n_either > least(n_before, n_after)
