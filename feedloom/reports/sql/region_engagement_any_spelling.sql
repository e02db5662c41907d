WITH spelled AS (
    SELECT customer_id, region, count(*) OVER (PARTITION BY region) AS uses FROM customers
), unified AS (
    SELECT customer_id,
           first(region) OVER (PARTITION BY strip_accents(lower(region)) ORDER BY uses DESC, region) AS region
    FROM spelled
)
SELECT region, count(DISTINCT customer_id) AS unique_customers, count(review_id) AS total_reviews,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       count(*) FILTER (rating >= 4) AS positive_reviews
FROM unified LEFT JOIN reviews USING (customer_id)
GROUP BY region
