WITH staged AS (
    SELECT id, customer_id, 1::BIGINT AS product_id, rating::INTEGER AS rating, comments, review_date,
           'survey' AS source
    FROM temp_survey
    UNION ALL
    SELECT id, customer_id, 3, rating, comments, DATE '2024-06-15', 'external' FROM raw_xml_reviews
)
SELECT (SELECT coalesce(max(review_id), 0) FROM reviews) + row_number() OVER (ORDER BY product_id, id)
           AS review_id,
       * EXCLUDE (id), if(rating > 127, 127, if(rating < -128, -128, rating))::TINYINT AS stored_rating
FROM staged
WHERE customer_id IS NOT NULL
