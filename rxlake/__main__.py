"""Entry point for ``python -m rxlake`` and for ``spark-submit``."""

from rxlake.cli import main

if __name__ == "__main__":
    main()
