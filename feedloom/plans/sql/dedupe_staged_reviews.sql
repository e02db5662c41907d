WITH staged AS (
    SELECT source, id, customer_id,
           regexp_replace(coalesce(comments, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
               AS comments
    FROM (
        SELECT 'survey' AS source, id, customer_id, comments FROM temp_survey
        UNION ALL SELECT 'external', id, customer_id, comments FROM raw_xml_reviews
    )
    WHERE customer_id IS NOT NULL
), compared AS (
    SELECT source, id, min(review_id) OVER alike AS first_stored, min(id) OVER alike AS first_staged
    FROM (FROM staged UNION ALL BY NAME FROM reviews)
    WINDOW alike AS (PARTITION BY customer_id, strip_accents(lower(source)), strip_accents(lower(comments)))
    QUALIFY id IS NOT NULL
)
SELECT source, id AS staged_id,
       CASE WHEN first_stored IS NOT NULL THEN 'stored' WHEN first_staged < id THEN 'repeat' ELSE 'new' END
           AS outcome,
       coalesce(first_stored, nullif(first_staged, id)) AS duplicate_of
FROM compared
