SELECT year(review_date)::INTEGER AS year, quarter(review_date)::INTEGER AS quarter,
       format('Q{}-{}', quarter(review_date), year(review_date)) AS period, count(*) AS review_count,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM reviews
WHERE review_date IS NOT NULL
GROUP BY ALL
