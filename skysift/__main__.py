"""Entry point for ``python -m skysift`` and for spark-submit."""

import sys

from skysift.cli import main

if __name__ == "__main__":
    sys.exit(main())
