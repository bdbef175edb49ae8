SELECT sponsor, count(*) FILTER (file_year = '2019') AS year_2019, count(*) FILTER (file_year = '2020') AS year_2020,
       count(*) FILTER (file_year = '2021') AS year_2021, count(*) AS n_rows
FROM trials
GROUP BY sponsor
