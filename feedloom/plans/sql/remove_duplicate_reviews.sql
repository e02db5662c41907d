SELECT review_id, customer_id, product_id, rating, comments, review_date, source
FROM reviews
QUALIFY review_id = min(review_id) OVER (
    PARTITION BY customer_id, strip_accents(lower(source)), strip_accents(lower(comments))
)
