SELECT category, count(*) AS total_reviews,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       max(rating) AS max_rating, min(rating) AS min_rating,
       count(*) FILTER (rating >= 4) AS satisfied_customers,
       round(1000 * satisfied_customers / total_reviews) / 10 AS satisfaction_rate_pct
FROM reviews JOIN products USING (product_id)
GROUP BY category
