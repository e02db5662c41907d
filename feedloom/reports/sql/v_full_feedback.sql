SELECT review_id, customer_id, c.name AS customer_name, email, region,
       p.product_id, p.name AS product_name, category, price, rating, comments, review_date, source,
       CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment_label
FROM reviews r
JOIN customers c USING (customer_id)
LEFT JOIN products p ON p.product_id = r.product_id
