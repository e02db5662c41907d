SELECT count(*) - count(review_date) AS null_dates FROM reviews
