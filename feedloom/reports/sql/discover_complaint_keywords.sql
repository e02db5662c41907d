WITH used AS (
    SELECT rating, unnest(list_distinct(regexp_extract_all(lower(comments), '\pL+'))) AS word FROM reviews
)
SELECT word,
       count(*) FILTER (rating <= 2) AS negative_reviews,
       count(*) FILTER (rating >= 4) AS positive_reviews,
       (negative_reviews + 1) / (positive_reviews + 1) AS odds,
       regexp_matches(word, 'damaged|late|defective|broken|poor|slow|average') AS already_listed
FROM used
GROUP BY word
HAVING negative_reviews >= 5 AND 1000 * negative_reviews >= (SELECT count(*) FROM reviews WHERE rating <= 2)
ORDER BY odds DESC, negative_reviews DESC, word
LIMIT 50
