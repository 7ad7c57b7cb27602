"""CLI entry point for ``python -m refrain`` and ``spark-submit``."""

from refrain.cli import main

if __name__ == "__main__":
    main()
