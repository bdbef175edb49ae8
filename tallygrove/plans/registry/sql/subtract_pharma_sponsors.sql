SELECT sponsor
FROM trials ANTI JOIN pharma ON replace(parent_company, '"', '') IS NOT DISTINCT FROM sponsor
