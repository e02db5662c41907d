WITH chosen AS (
    SELECT product_id, arg_max(new_product_id, request_id) AS wanted
    FROM product_requests JOIN products USING (product_id)
    WHERE request_kind = 'rekey' AND new_product_id IS NOT NULL
    GROUP BY product_id
), granted AS (
    FROM chosen
    WHERE wanted NOT IN (SELECT product_id FROM products)
    QUALIFY count(*) OVER (PARTITION BY wanted) = 1
)
SELECT 'products' AS table_name, product_id AS row_id, coalesce(wanted, product_id) AS product_id
FROM products LEFT JOIN granted USING (product_id)
UNION ALL
SELECT 'reviews', review_id, coalesce(wanted, product_id) FROM reviews LEFT JOIN granted USING (product_id)
