"""CLI entry point for ``python -m landfall`` and ``spark-submit landfall/__main__.py``."""

import sys

from landfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
