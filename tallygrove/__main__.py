"""CLI entry point for ``python -m tallygrove`` or ``spark-submit``."""

from tallygrove.cli import main

if __name__ == "__main__":
    main()
