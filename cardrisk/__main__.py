"""Entry point for `python -m cardrisk`, and the application file for `spark-submit`."""

import sys

from cardrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
