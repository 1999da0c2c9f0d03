"""Models trained on the snapshots: classifiers, forecasts, clusters, topics and recommendations."""
