"""Pipelines assembled from the operators: weather history, weather snapshots, air quality."""
