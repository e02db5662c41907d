SELECT product_id, name, category,
       count(*) AS review_count,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM reviews JOIN products USING (product_id)
GROUP BY ALL
HAVING avg_rating >= 4
