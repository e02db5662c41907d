SELECT CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment,
       count(*) AS review_count,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS percentage
FROM reviews
GROUP BY 1
