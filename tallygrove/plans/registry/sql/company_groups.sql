WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([company, parent_company]) AS a, unnest([parent_company, company]) AS b FROM pharma
), reachable AS (
    SELECT a AS company_name, a AS relative FROM links WHERE a <> ''
    UNION
    SELECT company_name, b FROM reachable JOIN links ON a = relative WHERE b <> ''
)
SELECT company_name, min(relative) AS group_name, count(*) AS group_size, coalesce(sum(n), 0)::BIGINT AS group_trials
FROM reachable LEFT JOIN (SELECT sponsor, count(*) AS n FROM trials GROUP BY sponsor) ON sponsor = relative
GROUP BY company_name
