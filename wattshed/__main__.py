"""Run with ``python -m wattshed``, or pass this file to ``spark-submit``."""

from wattshed.cli import main

if __name__ == "__main__":
    main()
