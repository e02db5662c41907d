WITH mentioned AS (
    SELECT review_date, category,
           unnest(list_filter(['damaged', 'late', 'defective', 'broken', 'poor', 'slow'],
                              lambda word: contains(lower(comments), word))) AS keyword
    FROM reviews JOIN products USING (product_id)
    WHERE review_date IS NOT NULL
)
SELECT review_date - days_back::INTEGER AS window_start, category, keyword, count(*) AS mentions
FROM (SELECT *, unnest(range(7)) AS days_back FROM mentioned)
GROUP BY ALL
