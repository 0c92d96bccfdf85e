"""CLI entry point. Run `python -m playtally` or pass this file to spark-submit."""

from playtally.cli import main

main()
