"""Clustering algorithms and their evaluation metrics.

Models are small and kept on the driver; everything that grows with the number of rows stays distributed in Spark.
"""
