"""CLI entry point for ``python -m meterwash`` and ``spark-submit meterwash/__main__.py``."""

from meterwash.cli import main

if __name__ == "__main__":
    main()
