"""Entry point for ``python -m veilmart`` and ``spark-submit``."""

import sys

from veilmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
