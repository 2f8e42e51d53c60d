"""CLI entry point for ``python -m forumlens`` and ``spark-submit``."""

import sys

from forumlens.cli import main

sys.exit(main())
