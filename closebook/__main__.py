"""CLI entry point for `python -m closebook` and spark-submit."""

import sys

from closebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
