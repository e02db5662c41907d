WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
           nullif(strip_accents(lower(
               regexp_replace(email, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
           )), '') AS address
    FROM (SELECT customer_id, email FROM customers UNION ALL SELECT customer_id, email FROM temp_survey)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM uses a JOIN uses b USING (address)
), reachable (customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size,
       customer_id IN (SELECT customer_id FROM customers) AS is_stored
FROM reachable
GROUP BY customer_id
