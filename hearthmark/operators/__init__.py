"""DataFrame operators for splitting, statistics, preprocessing, evaluation and explanation."""
