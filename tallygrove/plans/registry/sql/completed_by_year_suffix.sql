SELECT completion, completion[:3] AS month_text, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, completion)::INT AS place
FROM trials
WHERE status = 'Completed' AND ends_with(completion, '2021')
GROUP BY completion
