SELECT strftime(review_date, '%Y-%m') AS month, source, count(*) AS review_count,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM (
    SELECT customer_id, rating, review_date, source FROM reviews
    UNION ALL SELECT customer_id, rating, review_date, 'survey' FROM temp_survey
    UNION ALL SELECT customer_id, rating, DATE '2024-06-15', 'external' FROM raw_xml_reviews
)
WHERE customer_id IS NOT NULL AND review_date IS NOT NULL
GROUP BY ALL
