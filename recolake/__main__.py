"""CLI entry point for `python -m recolake` and spark-submit."""

from recolake.cli import main

if __name__ == "__main__":
    main()
