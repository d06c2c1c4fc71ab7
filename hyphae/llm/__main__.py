"""CLI entry point for the corpus jobs: `python -m hyphae.llm --help`."""

from hyphae import cli
from hyphae.llm import jobs

cli.main(offered=cli.discover_jobs([jobs]))
