-- For tables whose primary keys are unique and whose required columns are filled.
SELECT 'customers' AS table_name, customer_id AS row_id, 'duplicate_email' AS violation
FROM customers
QUALIFY customer_id > min(customer_id) OVER (PARTITION BY strip_accents(lower(email)))
UNION ALL SELECT 'customers', customer_id, 'name_too_long' FROM customers WHERE length(name) > 100
UNION ALL SELECT 'customers', customer_id, 'email_too_long' FROM customers WHERE length(email) > 150
UNION ALL SELECT 'customers', customer_id, 'region_too_long' FROM customers WHERE length(region) > 50
UNION ALL SELECT 'products', product_id, 'name_too_long' FROM products WHERE length(name) > 150
UNION ALL SELECT 'products', product_id, 'category_too_long' FROM products WHERE length(category) > 100
UNION ALL SELECT 'reviews', review_id, 'source_too_long' FROM reviews WHERE length(source) > 50
UNION ALL SELECT 'reviews', review_id, 'rating_out_of_range' FROM reviews WHERE rating < 1 OR rating > 5
UNION ALL SELECT 'reviews', review_id, 'unknown_customer' FROM reviews ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'reviews', review_id, 'unknown_product' FROM reviews ANTI JOIN products USING (product_id)
          WHERE product_id IS NOT NULL
