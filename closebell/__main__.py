"""Entry point for ``python -m closebell``."""

import sys

from closebell.cli import main

if __name__ == "__main__":
    sys.exit(main())
