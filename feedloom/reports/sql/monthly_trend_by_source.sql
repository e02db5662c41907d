SELECT strftime(review_date, '%Y-%m') AS month, source, count(*) AS review_count,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM reviews
WHERE review_date IS NOT NULL
GROUP BY ALL
