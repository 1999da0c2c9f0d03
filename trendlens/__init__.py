"""Apache Spark reports, analytics and streaming jobs for daily snapshots of trending videos."""

__version__ = "0.1.0"
