PIVOT (SELECT study_type, file_year, count(*) AS n FROM trials GROUP BY ALL)
ON 'year_' || file_year USING max(n)
GROUP BY study_type
