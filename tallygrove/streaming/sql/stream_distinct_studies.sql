SELECT file_year, first_day, count(*) AS n_new,
       sum(count(*)) OVER (PARTITION BY file_year ORDER BY first_day)::BIGINT AS n_studies
FROM (SELECT file_year, min(received_at)::DATE AS first_day FROM trials WHERE id IS NOT NULL GROUP BY file_year, id)
GROUP BY file_year, first_day
