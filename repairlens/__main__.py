"""CLI entry point for ``python -m repairlens`` and ``spark-submit``."""

from repairlens.cli import main

if __name__ == "__main__":
    main()
