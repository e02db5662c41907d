SELECT customer_id, region, count(review_id) AS total_reviews,
       count(DISTINCT product_id) AS products_reviewed,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date,
       last(rating ORDER BY review_date, review_id)
           FILTER (review_date IS NOT NULL AND rating IS NOT NULL) AS latest_rating,
       count(*) FILTER (regexp_matches(lower(comments), 'damaged|late|defective|broken|poor|slow|average'))
           AS complaint_reviews
FROM customers LEFT JOIN reviews USING (customer_id)
GROUP BY ALL
