WITH texts AS (
    SELECT DISTINCT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, md5(text) AS digest, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), sets AS (
    SELECT is_item, id, digest,
           list_distinct([
               concat_ws(' ', w[1], w[2], w[3], w[4], w[5])
               FOR w IN list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 1)]
           ]) AS shingles
    FROM worded
), shingled AS (
    SELECT is_item, id, digest, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM sets
)
SELECT doc.id AS doc_id, item.id AS item_id, count(*) AS n_shared, item.n_shingles AS n_item_shingles,
       count(*) / item.n_shingles AS containment
FROM shingled AS doc JOIN shingled AS item USING (shingle)
WHERE item.is_item AND NOT doc.is_item
GROUP BY doc.id, doc.digest, item.id, item.digest, item.n_shingles
HAVING 10 * count(*) >= 8 * item.n_shingles
