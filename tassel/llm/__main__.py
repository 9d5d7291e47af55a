"""Entry point for ``python -m tassel.llm`` and spark-submit."""

from tassel.llm.cli import main

if __name__ == "__main__":
    main()
