WITH members AS (
    SELECT w.id, m.key, m.type, m.value ->> '$' AS text
    FROM raw_web_feedback w, json_each(if(json_valid(w.payload), w.payload, '{}')) m
    WHERE starts_with(m.fullkey, '$.')
    QUALIFY m.id = max(m.id) OVER (PARTITION BY w.id, m.key)
), payloads AS (
    SELECT id,
           TRY_CAST(regexp_extract(max(text) FILTER (key = 'customer_id'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
               AS customer_id,
           TRY_CAST(regexp_extract(max(text) FILTER (key = 'rating'), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
               AS rating,
           max(text) FILTER (key = 'comments') AS comments
    FROM raw_web_feedback LEFT JOIN members USING (id)
    GROUP BY id
)
SELECT id AS staged_id, customer_id, 2::BIGINT AS product_id, rating, comments,
       DATE '2024-06-15' AS review_date, 'web' AS source,
       if(rating > 127, 127, if(rating < -128, -128, rating))::TINYINT AS stored_rating
FROM payloads
ANTI JOIN (FROM reviews WHERE strip_accents(lower(source)) = 'web') USING (customer_id)
WHERE customer_id IS NOT NULL
