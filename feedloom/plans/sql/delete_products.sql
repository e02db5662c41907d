WITH gone AS (
    SELECT product_id FROM products JOIN product_requests USING (product_id) WHERE request_kind = 'delete'
)
SELECT 'products' AS table_name, product_id AS row_id, product_id
FROM products ANTI JOIN gone USING (product_id)
UNION ALL
SELECT 'reviews', review_id, if(product_id IN (FROM gone), NULL, product_id) FROM reviews
