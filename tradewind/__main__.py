"""Entry point for `python -m tradewind` and `spark-submit`."""

import sys

from tradewind.cli import main

if __name__ == "__main__":
    sys.exit(main())
