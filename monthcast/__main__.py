"""Entry point for ``python -m monthcast`` and ``spark-submit``."""

from monthcast.cli import main

if __name__ == "__main__":
    main()
