WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, md5(text), text FROM benchmark
), words AS (
    SELECT doc_id, item, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, item,
           unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM words
    WHERE len(words) > 0
), items AS (
    SELECT item, shingle, count(*) OVER (PARTITION BY item) AS size FROM shingles WHERE item IS NOT NULL
), leaks AS (
    SELECT doc_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE shingles.item IS NULL
    GROUP BY doc_id, items.item, size
    HAVING 100 * count(*) >= 75 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
