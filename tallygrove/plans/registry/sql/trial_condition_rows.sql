SELECT id, file_year, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS condition_name
FROM (SELECT id, file_year, string_split(conditions, ',') AS pieces FROM trials)
