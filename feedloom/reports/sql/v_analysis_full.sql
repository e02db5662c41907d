SELECT review_id, customer_id, c.name AS customer_name, email, region,
       p.product_id, p.name AS product_name, category, price, rating, comments, review_date, source,
       strftime(review_date, '%Y-%m') AS review_month,
       quarter(review_date)::INTEGER AS review_quarter, year(review_date)::INTEGER AS review_year,
       CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment,
       replace(list_filter(['damaged', 'late', 'defective', 'broken', 'poor', 'slow', 'average'],
                           lambda word: contains(lower(comments), word))[1],
               'average', 'average quality') AS complaint_type
FROM reviews r
JOIN customers c USING (customer_id)
LEFT JOIN products p ON p.product_id = r.product_id
