"""Entry point for `python -m ratelens` and `spark-submit`."""

import sys

from ratelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
