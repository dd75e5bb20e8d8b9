"""CLI entry point. Run with ``python -m searchlens.llm`` or pass this file to ``spark-submit``."""

from searchlens.llm.cli import main

main()
