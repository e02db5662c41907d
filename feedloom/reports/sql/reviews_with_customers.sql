SELECT review_id, name AS customer_name, region, rating, comments, review_date, source
FROM reviews JOIN customers USING (customer_id)
