"""Entry point for ``python -m gridseries`` and ``spark-submit``."""

from gridseries.cli import main

if __name__ == "__main__":
    main()
