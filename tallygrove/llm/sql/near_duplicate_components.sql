WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id,
           list_distinct([
               concat_ws(' ', w[1], w[2], w[3], w[4], w[5])
               FOR w IN list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 1)]
           ]) AS shingles
    FROM worded
), shingled AS MATERIALIZED (
    SELECT row_no, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_no AS a, b.row_no AS b
    FROM shingled AS a JOIN shingled AS b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reachable AS (
    SELECT row_no, doc_id AS reached FROM sets
    UNION
    SELECT b, reached FROM reachable JOIN links ON a = row_no
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached) AS kept
FROM sets JOIN reachable USING (row_no)
GROUP BY row_no, doc_id, n_shingles
