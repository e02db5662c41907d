SELECT region, count(DISTINCT customer_id) AS unique_customers, count(review_id) AS total_reviews,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       count(*) FILTER (rating >= 4) AS positive_reviews
FROM customers LEFT JOIN reviews USING (customer_id)
GROUP BY region
