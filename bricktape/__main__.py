"""CLI entry point for ``python -m bricktape`` and ``spark-submit``."""

import sys

from bricktape.cli import main

if __name__ == "__main__":
    sys.exit(main())
