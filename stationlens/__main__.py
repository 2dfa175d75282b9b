"""CLI entry point for ``python -m stationlens`` and ``spark-submit``."""

import sys

from stationlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
