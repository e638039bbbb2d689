"""Models fitted on five-minute feature vectors and on log bodies."""
