SELECT strftime(review_date, '%Y-%m') AS month, count(*) AS review_count,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       count(*) FILTER (rating >= 4) AS positive_reviews,
       count(*) FILTER (rating <= 2) AS negative_reviews
FROM reviews
WHERE review_date IS NOT NULL
GROUP BY ALL
