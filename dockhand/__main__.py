"""CLI entry point. Run `python -m dockhand --help`, or pass this file to spark-submit."""

import sys

from dockhand.cli import main

if __name__ == "__main__":
    sys.exit(main())
