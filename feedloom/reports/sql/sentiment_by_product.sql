SELECT name AS product_name, category,
       count(*) FILTER (rating >= 4) AS positive,
       count(*) FILTER (rating = 3) AS neutral,
       count(*) FILTER (rating <= 2) AS negative,
       count(review_id) AS total_reviews,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM products LEFT JOIN reviews USING (product_id)
GROUP BY product_id, name, category
