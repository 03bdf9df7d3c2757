"""Entry point for ``python -m courtledger`` and ``spark-submit``."""

import sys

from courtledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
