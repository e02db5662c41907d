WITH rated AS (
    SELECT product_id, name AS product_name, category, count(*) AS total_reviews,
           round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
    FROM reviews JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, total_reviews DESC, product_id)::INTEGER
           AS position,
       *
FROM rated
QUALIFY position <= 10
