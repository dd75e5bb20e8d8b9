"""CLI entry point. Run with ``python -m searchlens`` or pass this file to ``spark-submit``."""

from searchlens.cli import main

main()
