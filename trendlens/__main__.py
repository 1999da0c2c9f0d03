"""CLI entry point. Run ``python -m trendlens`` or pass this file to ``spark-submit``."""

from trendlens.cli import main

main()
