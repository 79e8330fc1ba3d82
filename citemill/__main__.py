"""CLI entry point for ``python -m citemill`` and ``spark-submit``."""

import sys

from citemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
