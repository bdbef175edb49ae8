WITH records AS (
    SELECT * FROM trials WHERE file_year = '2021'
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(completion, '[A-Za-z]{3} [0-9]{4}') AND NOT ends_with(completion, '0000')
                   THEN try_strptime(completion, '%b %Y')::DATE END AS completion_month
    FROM records
), counted AS (
    SELECT 'studies' AS question, NULL AS item, count(DISTINCT id) AS n FROM records
    UNION ALL
    SELECT 'types', study_type, count(*) FROM records GROUP BY study_type
    UNION ALL
    SELECT 'conditions', piece, count(*)
    FROM (SELECT unnest(string_split(conditions, ',')) AS piece FROM records)
    WHERE piece <> ''
    GROUP BY piece
    UNION ALL
    SELECT 'sponsors', sponsor, count(*) FROM records ANTI JOIN pharma ON parent_company = sponsor GROUP BY sponsor
)
SELECT question, row_number() OVER (PARTITION BY question ORDER BY n DESC, item NULLS LAST)::INT AS place, item, n
FROM counted
QUALIFY place <= CASE question WHEN 'conditions' THEN 5 WHEN 'sponsors' THEN 10 ELSE place END
UNION ALL
SELECT 'months', month(completion_month)::INT, strftime(completion_month, '%b'), count(*)
FROM dated
WHERE status = 'Completed' AND year(completion_month) = 2021
GROUP BY completion_month
