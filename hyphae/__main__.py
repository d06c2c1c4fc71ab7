"""CLI entry point for `python -m hyphae` and spark-submit."""

from hyphae.cli import main

main()
