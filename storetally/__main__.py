"""Entry point for ``python -m storetally`` and ``spark-submit``."""

from storetally.cli import main

if __name__ == "__main__":
    main()
