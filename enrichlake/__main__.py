"""Entry point for ``python -m enrichlake`` and ``spark-submit``."""

from enrichlake.cli import main

if __name__ == "__main__":
    main()
