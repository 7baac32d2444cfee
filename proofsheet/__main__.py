"""Entry point for ``python -m proofsheet`` and for ``spark-submit``."""

import sys

from proofsheet.cli import main

if __name__ == "__main__":
    sys.exit(main())
