"""CLI entry point for `python -m lakeferry` and spark-submit."""

import sys

from lakeferry.cli import main

sys.exit(main())
