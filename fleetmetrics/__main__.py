"""CLI entry point for ``python -m fleetmetrics`` and ``spark-submit``."""

from fleetmetrics.cli import main

if __name__ == "__main__":
    main()
