"""Entry point of the corpus preparation CLI, for ``python -m tallygrove.llm`` or ``spark-submit``."""

from tallygrove.llm.cli import main

if __name__ == "__main__":
    main()
