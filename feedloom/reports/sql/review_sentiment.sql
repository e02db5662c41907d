SELECT review_id, c.name AS customer_name, region, p.name AS product_name, rating, comments, source,
       CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment
FROM reviews r
JOIN customers c USING (customer_id)
LEFT JOIN products p ON p.product_id = r.product_id
