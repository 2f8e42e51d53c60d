"""CLI entry point for ``python -m forumlens.llm`` and ``spark-submit``."""

import sys

from forumlens.llm.cli import main

sys.exit(main())
