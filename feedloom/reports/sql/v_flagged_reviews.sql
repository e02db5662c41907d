SELECT review_id, name AS customer_name, email, rating, comments, source, review_date
FROM reviews JOIN customers USING (customer_id)
WHERE rating <= 2
