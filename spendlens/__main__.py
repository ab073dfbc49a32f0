"""Entry point for ``python -m spendlens`` and ``spark-submit``."""

import sys

from spendlens.cli import main

sys.exit(main())
