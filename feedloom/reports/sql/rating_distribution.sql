SELECT rating, count(*) AS count FROM reviews GROUP BY ALL
