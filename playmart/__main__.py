"""CLI entry point. Run with ``python -m playmart`` or pass this file to ``spark-submit``."""

from playmart.cli import main

if __name__ == "__main__":
    main()
