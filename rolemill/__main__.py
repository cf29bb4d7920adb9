"""Entry point for `python -m rolemill` and for spark-submit."""

from rolemill.cli import main

if __name__ == "__main__":
    main()
