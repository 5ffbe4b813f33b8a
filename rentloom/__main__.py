"""Entry point for ``python -m rentloom`` and ``spark-submit``."""

from rentloom.cli import main

if __name__ == "__main__":
    main()
