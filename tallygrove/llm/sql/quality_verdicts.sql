WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), repeated_windows AS (
    SELECT row_no, start
    FROM (
        SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
               unnest(list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 0)]) AS five_words
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY row_no, five_words) > 1
), repeated_words AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS word_no FROM repeated_windows)
    GROUP BY row_no
), checked AS MATERIALIZED (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           concat_ws(
               ',',
               if(n_words < 10, 'too_short', NULL),
               if(100 * n_repeat_words > 20 * n_words, 'repeated_words', NULL),
               if(100 * n_symbols > 30 * n_words, 'symbols', NULL),
               if(100 * n_dup_lines > 50 * len(lines), 'repeated_lines', NULL)
           ) AS broken_rules
    FROM texts LEFT JOIN repeated_words USING (row_no)
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (broken_rules <> '') AS failed
    FROM checked
    WHERE source IS NOT NULL
    GROUP BY source
), prior AS (
    SELECT sum(failed) / sum(n) AS mean,
           ((sum(failed * failed / n) - sum(failed) * mean) / nullif(mean * (1 - mean), 0) - (count(*) - 1))
               / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1e6), 1e6) AS weight
    FROM hosts
), rates AS (
    SELECT source, (failed + (SELECT mean * weight FROM prior)) / (n + (SELECT weight FROM prior)) AS rate FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       broken_rules = '' AND coalesce(rate <= 0.5, true) AS kept, broken_rules,
       rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_rejected
FROM checked LEFT JOIN rates USING (source)
