WITH labelled AS (
    SELECT CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment,
           regexp_matches(lower(comments), 'excellent|great|good') AS praises,
           regexp_matches(lower(comments), 'late|poor|average') AS criticises
    FROM reviews
)
SELECT sentiment,
       CASE WHEN praises AND criticises THEN 'mixed' WHEN praises THEN 'positive'
            WHEN criticises THEN 'negative' ELSE 'none' END AS keyword_tone,
       count(*) AS review_count,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY sentiment)) / 10 AS percentage
FROM labelled
GROUP BY 1, 2
