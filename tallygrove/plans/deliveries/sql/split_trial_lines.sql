SELECT line_id, len(f)::INT AS n_fields, f[1] AS field_0, f[2] AS field_1, f[3] AS field_2, f[5] AS field_4,
       f[6] AS field_5, f[8] AS field_7
FROM (SELECT *, string_split(line_text, '|') AS f FROM trial_lines)
QUALIFY line_text <> first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no)
