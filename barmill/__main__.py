"""CLI entry point for ``python -m barmill`` and ``spark-submit barmill/__main__.py``."""

import sys

from barmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
