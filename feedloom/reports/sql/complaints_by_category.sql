SELECT category, count(*) AS total_reviews,
       count(*) FILTER (contains(lower(comments), 'damaged')) AS damaged,
       count(*) FILTER (contains(lower(comments), 'late')) AS late,
       count(*) FILTER (contains(lower(comments), 'defective')) AS defective,
       count(*) FILTER (contains(lower(comments), 'broken')) AS broken,
       count(*) FILTER (contains(lower(comments), 'poor')) AS poor,
       count(*) FILTER (contains(lower(comments), 'slow')) AS slow,
       count(*) FILTER (regexp_matches(lower(comments), 'damaged|late|defective|broken|poor|slow'))
           AS total_complaint_mentions
FROM reviews JOIN products USING (product_id)
GROUP BY category
