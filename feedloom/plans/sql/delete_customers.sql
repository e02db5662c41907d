WITH gone AS (
    SELECT customer_id FROM customers JOIN customer_requests USING (customer_id) WHERE request_kind = 'delete'
)
SELECT 'customers' AS table_name, customer_id AS row_id, customer_id
FROM customers ANTI JOIN gone USING (customer_id)
UNION ALL
SELECT 'reviews', review_id, customer_id FROM reviews ANTI JOIN gone USING (customer_id)
