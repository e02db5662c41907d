SELECT review_id, customer_id, product_id,
       CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END::TINYINT AS rating,
       trim(comments, ' ') AS comments, review_date, source
FROM reviews
