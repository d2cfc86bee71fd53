"""CLI entry point for ``python -m plumeledger`` and ``spark-submit``."""

from plumeledger.cli import main

if __name__ == "__main__":
    main()
