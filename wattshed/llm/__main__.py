"""Run with ``python -m wattshed.llm``, or pass this file to ``spark-submit``."""

from wattshed.llm.cli import main

if __name__ == "__main__":
    main()
