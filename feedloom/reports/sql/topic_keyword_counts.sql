SELECT sum(if(regexp_matches(lower(comments), 'delivery'), 1, 0))::BIGINT AS delivery_mentions,
       sum(if(regexp_matches(lower(comments), 'quality'), 1, 0))::BIGINT AS quality_mentions,
       sum(if(regexp_matches(lower(comments), 'service'), 1, 0))::BIGINT AS service_mentions,
       sum(if(regexp_matches(lower(comments), 'price'), 1, 0))::BIGINT AS price_mentions,
       sum(if(regexp_matches(lower(comments), 'excellent|great|good'), 1, 0))::BIGINT AS positive_keyword_mentions,
       sum(if(regexp_matches(lower(comments), 'late|poor|average'), 1, 0))::BIGINT AS negative_keyword_mentions
FROM reviews
