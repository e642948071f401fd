"""CLI entry point for ``python -m rostrum`` and ``spark-submit``."""

from rostrum.cli import main

if __name__ == "__main__":
    main()
