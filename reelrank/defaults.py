"""Default settings for the baselines and the evaluation protocol."""

LIKE_THRESHOLD = 4.0  # minimum star rating that counts as a like
HOLDOUT_SIZE = 5  # latest ratings per user that are held out for testing
TOP_K = 10  # movies per recommendation list, the K of Precision@K
MIN_RATINGS = 50  # minimum ratings for a movie's mean to be considered reliable
MIN_COMMON_USERS = (
    5  # minimum users who liked both movies for the pair to count as similar
)
NUM_NEGATIVES = 200  # unseen movies sampled per user for evaluation
SEED = 42
