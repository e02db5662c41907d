SELECT * FROM (VALUES
    ('customers', (SELECT count(*) FROM customers)),
    ('products', (SELECT count(*) FROM products)),
    ('reviews', (SELECT count(*) FROM reviews)),
    ('duplicates_found', (
        SELECT count(*) - count(DISTINCT strip_accents(lower(customer_id || '|' || source || '|' || comments)))
        FROM reviews
    )),
    ('orphaned_reviews', (SELECT count(*) FROM reviews ANTI JOIN customers USING (customer_id))),
    ('invalid_ratings', (SELECT count(*) FILTER (rating < 1 OR rating > 5) FROM reviews)),
    ('null_dates', (SELECT count(*) - count(review_date) FROM reviews))
) AS checks (check_name, value)
