WITH members AS (
    SELECT w.id, m.key, m.type, m.value ->> '$' AS text
    FROM raw_web_feedback w, json_each(if(json_valid(w.payload), w.payload, '{}')) m
    WHERE starts_with(m.fullkey, '$.')
    QUALIFY m.id = max(m.id) OVER (PARTITION BY w.id, m.key)
)
SELECT key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS payloads, min(id) AS first_id, max(id) AS last_id
FROM members
GROUP BY ALL
