"""Entry point for ``python -m postlake`` and ``spark-submit``."""

from postlake.cli import main

if __name__ == "__main__":
    main()
