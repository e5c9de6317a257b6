"""The entry point for ``python -m snaplake`` and for ``spark-submit``."""

import sys

from snaplake.cli import main

if __name__ == "__main__":
    sys.exit(main())
