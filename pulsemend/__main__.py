"""CLI entry point for ``python -m pulsemend`` and ``spark-submit``."""

from pulsemend.cli import main

if __name__ == "__main__":
    main()
