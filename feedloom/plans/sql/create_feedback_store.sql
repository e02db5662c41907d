SELECT * FROM (VALUES
    ('customers', 'customer_id,name,email,region', 0),
    ('products', 'product_id,name,category,price', (SELECT count(*) FROM products)),
    ('reviews', 'review_id,customer_id,product_id,rating,comments,review_date,source', 0),
    ('raw_web_feedback', 'id,payload', 0),
    ('raw_xml_reviews', 'id,customer_id,rating,comments', 0)
) AS created (table_name, column_names, row_count)
