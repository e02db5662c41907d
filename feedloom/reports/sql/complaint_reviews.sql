SELECT review_id, c.name AS customer_name, region, p.name AS product_name, category,
       rating, comments, source, review_date,
       replace(list_filter(['damaged', 'late', 'defective', 'broken', 'poor', 'slow', 'average'],
                           lambda word: contains(lower(comments), word))[1],
               'average', 'average quality') AS complaint_type
FROM reviews r
JOIN customers c USING (customer_id)
LEFT JOIN products p ON p.product_id = r.product_id
WHERE complaint_type IS NOT NULL
