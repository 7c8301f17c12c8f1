"""Models for regions, category and follower count imputation, tag recommendations and themes."""
