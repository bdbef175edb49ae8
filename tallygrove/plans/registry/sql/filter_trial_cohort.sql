SELECT id AS study_id, sponsor, status, completion, file_year
FROM trials
WHERE file_year IN ('2020', '2021') AND study_type = 'Interventional' AND status IS DISTINCT FROM 'Withdrawn'
