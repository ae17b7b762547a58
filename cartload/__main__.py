"""Entry point for `python -m cartload` and `spark-submit`."""

import sys

from cartload.cli import main

if __name__ == "__main__":
    sys.exit(main())
