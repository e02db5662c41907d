SELECT review_id, name AS customer_name, email, rating, comments, source, review_date,
       replace(list_filter(['damaged', 'late', 'defective', 'broken', 'poor', 'slow', 'average'],
                           lambda word: contains(lower(comments), word))[1],
               'average', 'average quality') AS complaint_type
FROM reviews JOIN customers USING (customer_id)
WHERE rating <= 2
