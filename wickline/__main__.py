"""Entry point for `python -m wickline` and spark-submit."""

import sys

from wickline.cli import main

if __name__ == "__main__":
    sys.exit(main())
