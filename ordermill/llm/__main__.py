"""Corpus job entry point for ``python -m ordermill.llm`` and ``spark-submit``."""

from ordermill.llm.cli import main

if __name__ == "__main__":
    main()
