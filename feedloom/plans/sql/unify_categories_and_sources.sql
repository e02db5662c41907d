WITH categories AS (
    SELECT product_id,
           first(category) OVER (PARTITION BY strip_accents(lower(category)) ORDER BY uses DESC, category) AS label
    FROM (SELECT *, count(*) OVER (PARTITION BY category) AS uses FROM products)
), sourced AS (
    SELECT rating, review_date,
           first(source) OVER (PARTITION BY strip_accents(lower(source)) ORDER BY uses DESC, source) AS label
    FROM (SELECT *, count(*) OVER (PARTITION BY source) AS uses FROM reviews)
)
SELECT 'complaints_by_category' AS report, label, NULL::VARCHAR AS month, count(*) AS review_count,
       NULL::DOUBLE AS avg_rating, NULL::DOUBLE AS satisfaction_rate_pct,
       count(*) FILTER (regexp_matches(lower(comments), 'damaged|late|defective|broken|poor|slow'))
           AS total_complaint_mentions
FROM reviews JOIN categories USING (product_id)
GROUP BY label
UNION ALL
SELECT 'category_satisfaction', label, NULL, count(*), round(100 * sum(rating) / count(rating)) / 100,
       round(1000 * count(*) FILTER (rating >= 4) / count(*)) / 10, NULL
FROM reviews JOIN categories USING (product_id)
GROUP BY label
UNION ALL
SELECT 'monthly_trend_by_source', label, strftime(review_date, '%Y-%m') AS month, count(*),
       round(100 * sum(rating) / count(rating)) / 100, NULL, NULL
FROM sourced
WHERE review_date IS NOT NULL
GROUP BY label, month
