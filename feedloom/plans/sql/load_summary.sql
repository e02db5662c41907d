WITH counted AS (
    SELECT count(*) AS total,
           count(DISTINCT (customer_id, strip_accents(lower(source)), strip_accents(lower(comments)))) AS different
    FROM reviews
)
SELECT * FROM (VALUES
    ('row_counts', 'customers', (SELECT count(*) FROM customers)),
    ('row_counts', 'products', (SELECT count(*) FROM products)),
    ('row_counts', 'reviews', (SELECT total FROM counted)),
    ('integrity', 'orphaned_reviews', (SELECT count(*) FROM reviews ANTI JOIN customers USING (customer_id))),
    ('integrity', 'total_reviews', (SELECT total FROM counted)),
    ('integrity', 'distinct_reviews', (SELECT different FROM counted)),
    ('integrity', 'possible_duplicates', (SELECT total - different FROM counted))
) AS fixed (section, metric, value)
UNION ALL
SELECT 'ratings',
       format('{} ({})', coalesce(rating::VARCHAR, 'None'),
              coalesce(MAP {1: 'Very Bad', 2: 'Bad', 3: 'Average', 4: 'Good', 5: 'Excellent'}[rating], '?')),
       count(*)
FROM reviews
GROUP BY rating
