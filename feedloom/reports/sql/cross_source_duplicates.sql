WITH posts AS (
    SELECT review_id, customer_id, rating, lower(source) AS channel,
           regexp_replace(comments, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS text
    FROM reviews
)
SELECT min(review_id) AS first_review_id, customer_id, first(text ORDER BY review_id) AS comments,
       string_agg(DISTINCT channel, ',' ORDER BY channel) AS sources,
       count(*) AS review_count, count(DISTINCT rating) > 1 AS ratings_differ
FROM posts
WHERE channel IN ('survey', 'web', 'external') AND text <> ''
GROUP BY customer_id, strip_accents(lower(text))
HAVING count(DISTINCT channel) > 1
