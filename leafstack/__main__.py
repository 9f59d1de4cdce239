"""Entry point for ``python -m leafstack`` and for ``spark-submit``."""

from leafstack.cli import main

if __name__ == "__main__":
    main()
