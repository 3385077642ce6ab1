"""CLI entry point for ``python -m shelfmark.llm`` and ``spark-submit``."""

from shelfmark.llm.cli import main

if __name__ == "__main__":
    main()
