WITH rated AS (
    SELECT category, product_id, name AS product_name, count(*) AS total_reviews,
           round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
           [count(*) FILTER (contains(lower(comments), 'damaged')),
            count(*) FILTER (contains(lower(comments), 'late')),
            count(*) FILTER (contains(lower(comments), 'defective')),
            count(*) FILTER (contains(lower(comments), 'broken')),
            count(*) FILTER (contains(lower(comments), 'poor')),
            count(*) FILTER (contains(lower(comments), 'slow')),
            count(*) FILTER (contains(lower(comments), 'average'))] AS mentions
    FROM reviews JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY avg_rating DESC NULLS LAST, total_reviews DESC, product_id
       )::INTEGER AS position,
       product_id, product_name, total_reviews, avg_rating,
       ['damaged', 'late', 'defective', 'broken', 'poor', 'slow', 'average']
           [list_position(mentions, greatest(list_max(mentions), 1))] AS top_complaint
FROM rated
QUALIFY position <= 10
