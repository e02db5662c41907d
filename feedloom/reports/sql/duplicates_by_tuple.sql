SELECT count(*) AS total_reviews,
       count(DISTINCT (customer_id, strip_accents(lower(source)), strip_accents(lower(comments))))
           AS distinct_reviews,
       total_reviews - distinct_reviews AS possible_duplicates
FROM reviews
