SELECT count(*) AS orphaned_reviews FROM reviews ANTI JOIN customers USING (customer_id)
