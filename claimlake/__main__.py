"""CLI entry point: run `python -m claimlake`, or pass this file to spark-submit."""

import sys

from claimlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
