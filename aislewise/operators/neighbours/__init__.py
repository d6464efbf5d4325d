"""Nearest-neighbour and radius joins that use spatial partitioning to compare only nearby rows."""
