SELECT count(*) FILTER (rating < 1 OR rating > 5) AS invalid_ratings FROM reviews
