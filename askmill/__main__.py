"""CLI entry point for ``python -m askmill`` and ``spark-submit askmill/__main__.py``."""

import sys

from askmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
