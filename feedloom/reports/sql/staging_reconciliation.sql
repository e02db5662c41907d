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
), keyed AS (
    SELECT id, review_id, customer_id, strip_accents(lower(source)) AS source,
           strip_accents(lower(
               regexp_replace(coalesce(comments, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
           )) AS text
    FROM (
        SELECT 'web' AS source, id, customer_id, comments FROM payloads
        UNION ALL BY NAME SELECT 'external' AS source, id, customer_id, comments FROM raw_xml_reviews
        UNION ALL BY NAME SELECT source, review_id, customer_id, comments FROM reviews
    )
), staged AS (
    SELECT *, count(review_id) OVER (PARTITION BY customer_id, source, text) AS loads
    FROM keyed
    QUALIFY id IS NOT NULL
)
SELECT source,
       CASE WHEN customer_id IS NULL THEN 'no_customer_id'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
            WHEN loads = 0 THEN 'not_loaded' WHEN loads = 1 THEN 'loaded_once'
            ELSE 'loaded_repeatedly' END AS status,
       count(*) AS staged_rows, min(id) AS first_staged_id
FROM staged
GROUP BY 1, 2
