"""Feature matrices and distance computations inside Spark tasks."""
