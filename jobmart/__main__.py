"""Entry point for ``python -m jobmart`` and ``spark-submit``."""

import sys

from jobmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
