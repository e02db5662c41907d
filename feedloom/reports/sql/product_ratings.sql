SELECT name AS product_name, category, count(review_id) AS total_reviews,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       count(*) FILTER (rating >= 4) AS positive_reviews,
       count(*) FILTER (rating <= 2) AS negative_reviews
FROM products LEFT JOIN reviews USING (product_id)
GROUP BY product_id, name, category
