"""Entry point for running the CLI with ``python -m tassel`` or spark-submit."""

from tassel.cli import main

if __name__ == "__main__":
    main()
