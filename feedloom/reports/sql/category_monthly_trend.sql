WITH dated AS (
    SELECT category, date_trunc('month', review_date) AS first_day, rating
    FROM reviews JOIN products USING (product_id)
    WHERE review_date IS NOT NULL
), looking_back AS (
    SELECT m.category, m.first_day, rating, date_diff('month', d.first_day, m.first_day) AS age
    FROM (SELECT DISTINCT category, first_day FROM dated) m
    JOIN dated d ON d.category IS NOT DISTINCT FROM m.category
    WHERE age BETWEEN 0 AND 2
)
SELECT category, strftime(first_day, '%Y-%m') AS month, count(*) FILTER (age = 0) AS review_count,
       round(100 * sum(rating) FILTER (age = 0) / count(rating) FILTER (age = 0)) / 100 AS avg_rating,
       count(*) FILTER (age = 0) - count(*) FILTER (age = 1) AS count_change,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating_3m
FROM looking_back
GROUP BY ALL
