SELECT 'Duplicate reviews' AS check_name,
       count(*) - count(DISTINCT strip_accents(lower(customer_id || '|' || source || '|' || comments)))
           AS duplicates_found
FROM reviews
