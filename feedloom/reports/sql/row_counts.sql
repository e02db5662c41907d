SELECT * FROM (VALUES
    ('customers', (SELECT count(*) FROM customers)),
    ('products', (SELECT count(*) FROM products)),
    ('reviews', (SELECT count(*) FROM reviews))
) AS counted (table_name, row_count)
