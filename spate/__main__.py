"""CLI entry point for ``python -m spate`` and ``spark-submit``."""

from spate.cli import main

main()
