SELECT min(review_id) AS first_review_id, customer_id,
       first(r.source ORDER BY review_id) AS source, first(r.comments ORDER BY review_id) AS comments,
       max(review_id) AS last_review_id, count(*) AS copies, count(DISTINCT rating) AS distinct_ratings
FROM reviews r
GROUP BY customer_id, strip_accents(lower(r.source)), strip_accents(lower(r.comments))
HAVING copies > 1
