"""CLI entry point for `python -m nutriq` and `spark-submit`."""

import sys

from nutriq.cli import main

if __name__ == "__main__":
    sys.exit(main())
