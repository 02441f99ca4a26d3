"""CLI entry point for ``python -m tastemill`` and ``spark-submit``."""

from tastemill.cli import main

if __name__ == "__main__":
    main()
