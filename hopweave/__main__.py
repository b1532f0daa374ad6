"""Entry point for ``python -m hopweave`` and ``spark-submit``."""

import sys

from hopweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
