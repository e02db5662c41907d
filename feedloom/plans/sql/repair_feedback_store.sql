WITH people AS (
    SELECT *, length(email) > 150 AS set_aside,
           min(customer_id) OVER (PARTITION BY length(email) > 150, strip_accents(lower(email))) AS survivor
    FROM customers
), mended AS (
    SELECT r.*, coalesce(set_aside, true) AS orphaned, survivor, p.product_id AS known_product,
           if(rating < 1, 1, if(rating > 5, 5, rating))::TINYINT AS clamped
    FROM reviews r LEFT JOIN people USING (customer_id) LEFT JOIN products p ON p.product_id = r.product_id
)
SELECT 'customers' AS table_name, customer_id AS row_id,
       CASE WHEN set_aside THEN 'quarantined' WHEN survivor < customer_id THEN 'merged'
            WHEN length(name) > 100 OR length(region) > 50 THEN 'changed' ELSE 'kept' END AS outcome,
       if(set_aside, customer_id, survivor) AS customer_id, NULL::BIGINT AS product_id, NULL::TINYINT AS rating
FROM people
UNION ALL
SELECT 'products', product_id, if(length(name) > 150 OR length(category) > 100, 'changed', 'kept'), NULL, product_id, NULL
FROM products
UNION ALL
SELECT 'reviews', review_id,
       CASE WHEN orphaned THEN 'quarantined'
            WHEN survivor < customer_id OR known_product IS DISTINCT FROM product_id OR clamped <> rating
                 OR length(source) > 50 THEN 'changed'
            ELSE 'kept' END,
       if(orphaned, customer_id, survivor), if(orphaned, product_id, known_product), if(orphaned, rating, clamped)
FROM mended
