SELECT source, min(file_id) AS first_file_id, max(file_id) AS last_file_id, count(*) AS deliveries
FROM (
    SELECT 'survey' AS source, file_id, file_text FROM survey_files
    UNION ALL SELECT 'web', file_id, file_text FROM web_files
    UNION ALL SELECT 'external', file_id, file_text FROM external_files
)
WHERE file_text <> ''
GROUP BY source, file_text
HAVING deliveries > 1
