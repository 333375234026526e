"""CLI entry point for ``python -m fleetmetrics.llm`` and ``spark-submit``."""

from fleetmetrics.llm.cli import main

if __name__ == "__main__":
    main()
