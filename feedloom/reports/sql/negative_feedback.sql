SELECT name, email, rating, comments, source
FROM reviews JOIN customers USING (customer_id)
WHERE rating <= 2
