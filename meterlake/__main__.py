"""Run as ``python -m meterlake``, or pass this file to ``spark-submit``."""

import sys

from meterlake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
