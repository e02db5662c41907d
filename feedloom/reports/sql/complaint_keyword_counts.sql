SELECT sum(if(regexp_matches(lower(comments), 'damaged'), 1, 0))::BIGINT AS damaged,
       sum(if(regexp_matches(lower(comments), 'late'), 1, 0))::BIGINT AS late,
       sum(if(regexp_matches(lower(comments), 'defective'), 1, 0))::BIGINT AS defective,
       sum(if(regexp_matches(lower(comments), 'broken'), 1, 0))::BIGINT AS broken,
       sum(if(regexp_matches(lower(comments), 'poor'), 1, 0))::BIGINT AS poor,
       sum(if(regexp_matches(lower(comments), 'slow'), 1, 0))::BIGINT AS slow,
       sum(if(regexp_matches(lower(comments), 'average'), 1, 0))::BIGINT AS average_mentions,
       count(*) AS total_reviews
FROM reviews
