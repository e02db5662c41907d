"""Models trained on reviews: sentiment, ratings, complaint topics and recommendations."""
