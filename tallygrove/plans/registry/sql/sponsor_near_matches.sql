-- DuckDB's levenshtein counts bytes, so the three kinds of edit are spelled out on code points.
WITH sponsors AS (
    SELECT sponsor, count(*) AS n
    FROM trials
    WHERE sponsor <> '' AND NOT EXISTS (SELECT 1 FROM pharma WHERE parent_company = sponsor)
    GROUP BY sponsor
), parents AS (
    SELECT DISTINCT parent_company FROM pharma WHERE parent_company <> ''
), cut_sponsors AS (
    SELECT sponsor, n, cut, sponsor[:cut - 1] || sponsor[cut + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(sponsor))) AS cut FROM sponsors)
), cut_parents AS (
    SELECT parent_company, cut, parent_company[:cut - 1] || parent_company[cut + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(parent_company))) AS cut FROM parents)
)
SELECT sponsor, parent_company, n FROM cut_sponsors JOIN cut_parents USING (cut, rest)
UNION
SELECT sponsor, parent_company, n FROM cut_sponsors JOIN parents ON rest = parent_company
UNION
SELECT sponsor, parent_company, n FROM sponsors JOIN cut_parents ON rest = sponsor
