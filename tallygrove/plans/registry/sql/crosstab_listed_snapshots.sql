SELECT study_type, max(n) FILTER (file_year = '2020') AS year_2020, max(n) FILTER (file_year = '2021') AS year_2021
FROM (SELECT study_type, file_year, count(completion) AS n FROM trials GROUP BY ALL)
GROUP BY study_type
