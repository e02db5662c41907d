WITH monthly AS (
    SELECT product_id, name, date_trunc('month', review_date) AS first_day, count(*) AS review_count,
           count(*) FILTER (regexp_matches(lower(comments), 'damaged|late|defective|broken|poor|slow')) AS complaints
    FROM reviews JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT now.product_id, strftime(now.first_day, '%Y-%m') AS month, now.name AS product_name,
       now.review_count, now.complaints,
       sum(past.review_count)::BIGINT AS baseline_reviews,
       sum(past.complaints)::BIGINT AS baseline_complaints
FROM monthly now
JOIN monthly past
  ON past.product_id = now.product_id AND date_diff('month', past.first_day, now.first_day) BETWEEN 1 AND 3
GROUP BY ALL
HAVING now.complaints >= 3 AND baseline_reviews >= 5
   AND now.complaints * baseline_reviews >= 2 * baseline_complaints * now.review_count
