"""CLI for the corpus queries: ``python -m rxtrends.llm <query> <data folder> [options]``."""

import sys

from rxtrends.cli import discover_jobs, main
from rxtrends.llm import queries

sys.exit(main(jobs=discover_jobs(queries)))
