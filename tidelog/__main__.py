"""Entry point for `python -m tidelog` and `spark-submit`."""

import sys

from tidelog.cli import main

if __name__ == "__main__":
    sys.exit(main())
