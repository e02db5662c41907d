SELECT region, count(review_id) AS total_reviews,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM customers LEFT JOIN reviews USING (customer_id)
GROUP BY region
