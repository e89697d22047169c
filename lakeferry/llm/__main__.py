"""Corpus CLI entry point for `python -m lakeferry.llm` and spark-submit."""

from lakeferry.llm.cli import main

main()
