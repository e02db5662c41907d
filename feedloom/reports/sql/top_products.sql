SELECT product_id, name AS product_name, category, price, count(*) AS total_reviews,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       count(*) FILTER (rating >= 4) AS positive_count,
       count(*) FILTER (rating <= 2) AS negative_count
FROM reviews JOIN products USING (product_id)
GROUP BY ALL
ORDER BY avg_rating DESC NULLS LAST, total_reviews DESC, product_id
LIMIT 10
