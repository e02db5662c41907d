SELECT rating,
       coalesce(MAP {1: 'Very Bad', 2: 'Bad', 3: 'Average', 4: 'Good', 5: 'Excellent'}[rating], '?') AS label,
       count(*) AS count
FROM reviews
GROUP BY rating
